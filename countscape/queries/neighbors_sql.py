"""SQL equivalents of the queries in `neighbors`, using brute-force pairwise comparison."""

from countscape.queries.shared_sql import META_CTE, PROFILES_CTE, PROJECTS_CTE
from countscape.schemas import LABEL_COLUMNS

_NEIGHBORS_CTE = f"""
{PROFILES_CTE},
distances AS (
    SELECT a.id, b.id AS neighbor_id, round(list_distance(a.features, b.features), 4) AS distance
    FROM vectors a JOIN vectors b ON a.id <> b.id
),
neighbors AS MATERIALIZED (
    SELECT id, neighbor_id,
           (row_number() OVER (PARTITION BY id ORDER BY distance, neighbor_id))::INTEGER AS rank,
           distance
    FROM distances QUALIFY rank <= 15
)"""

_WEIGHTS_CTE = f"""
{_NEIGHBORS_CTE},
scales AS (
    SELECT id, coalesce(min(distance) FILTER (distance > 0), 0) AS rho, list(distance) AS distances
    FROM neighbors GROUP BY id
),
bisection AS (
    SELECT id, rho, [greatest(d - rho, 0) FOR d IN distances] AS gaps,
           1024::DOUBLE AS sigma, 512::DOUBLE AS stride
    FROM scales
    UNION ALL
    SELECT id, rho, gaps,
           sigma - stride * sign(list_sum([exp(-gap / sigma) FOR gap IN gaps]) - log2(len(gaps))),
           stride / 2
    FROM bisection WHERE stride > 1e-15
),
solved AS (
    SELECT id, rho,
           CASE WHEN len([gap FOR gap IN gaps IF gap = 0]) < log2(len(gaps))
                THEN sigma ELSE 0 END AS sigma
    FROM bisection WHERE stride <= 1e-15
),
raw_weights AS (
    SELECT id, neighbor_id, rho, sigma,
           CASE WHEN distance <= rho THEN 1 WHEN sigma = 0 THEN 0
                ELSE exp((rho - distance) / sigma) END AS raw
    FROM neighbors JOIN solved USING (id)
),
weights AS (
    SELECT * EXCLUDE (raw), CASE WHEN raw < 1e-9 THEN 0 ELSE raw END AS weight FROM raw_weights
)"""

NEAREST_NEIGHBORS = f"WITH {_NEIGHBORS_CTE} SELECT * FROM neighbors"

MEMBERSHIP_WEIGHTS = f"WITH RECURSIVE {_WEIGHTS_CTE} SELECT * FROM weights"

FUZZY_EDGES = f"""
WITH RECURSIVE {_WEIGHTS_CTE}
SELECT least(id, neighbor_id) AS id_a, greatest(id, neighbor_id) AS id_b,
       sum(weight) - CASE WHEN count(*) = 2 THEN product(weight) ELSE 0 END AS strength
FROM weights WHERE weight > 0 GROUP BY id_a, id_b
"""

PROJECT_VOTES = f"""
WITH {_NEIGHBORS_CTE}, {PROJECTS_CTE},
votes AS (
    SELECT n.id, project_id AS voted_project, count(*) AS n_votes
    FROM neighbors n JOIN projects p ON p.id = n.neighbor_id GROUP BY n.id, project_id
    QUALIFY row_number() OVER (PARTITION BY n.id ORDER BY count(*) DESC, project_id) = 1
)
SELECT id, project_id, voted_project, coalesce(n_votes, 0)::INTEGER AS n_votes,
       project_id = voted_project AS agrees
FROM vectors LEFT JOIN projects USING (id) LEFT JOIN votes USING (id)
"""

LABEL_AGREEMENT = f"""
WITH {PROFILES_CTE}, {META_CTE},
mapped AS (FROM vectors WHERE id IN (SELECT file_id FROM meta)),
neighbors AS (
    SELECT a.id, b.id AS neighbor_id FROM mapped a JOIN mapped b ON a.id <> b.id
    QUALIFY row_number() OVER (PARTITION BY a.id
                               ORDER BY round(list_distance(a.features, b.features), 4), b.id) <= 15
),
known AS (
    SELECT id, column_name, min(value) AS value
    FROM (SELECT id, unnest({list(LABEL_COLUMNS)}) AS column_name,
                 unnest([{", ".join(LABEL_COLUMNS)}]) AS value
          FROM meta JOIN mapped ON id = file_id)
    WHERE lower(trim(value, ' ')) NOT IN ('', '--', 'not reported') GROUP BY id, column_name
),
observed AS (
    SELECT a.column_name, count(*) AS n_pairs, avg((a.value = b.value)::INTEGER) AS agreement
    FROM neighbors n JOIN known a ON a.id = n.id
    JOIN known b ON b.id = n.neighbor_id AND b.column_name = a.column_name GROUP BY a.column_name
),
expected AS (
    SELECT column_name, count(*) AS n_values, sum(n * n) / sum(n) ** 2 AS chance
    FROM (SELECT column_name, count(*) AS n FROM known GROUP BY column_name, value)
    GROUP BY column_name
)
SELECT column_name, n_values, coalesce(n_pairs, 0) AS n_pairs, agreement, chance,
       (agreement - chance) / nullif(1 - chance, 0) AS kappa
FROM expected LEFT JOIN observed USING (column_name)
"""

MUTUAL_COMPONENTS = f"""
WITH RECURSIVE {_NEIGHBORS_CTE},
mutual AS MATERIALIZED (
    SELECT a.id, a.neighbor_id
    FROM neighbors a JOIN neighbors b ON b.id = a.neighbor_id AND b.neighbor_id = a.id
),
reach AS (
    SELECT id, id AS reached FROM vectors
    UNION
    SELECT r.id, m.neighbor_id FROM reach r JOIN mutual m ON m.id = r.reached
)
SELECT id, min(reached) AS component, count(*) AS n_members FROM reach GROUP BY id
"""
