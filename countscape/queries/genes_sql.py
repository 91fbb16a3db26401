"""Reference SQL for the queries in `genes`. Approximate queries have no exact SQL equivalent."""

from countscape.queries.shared_sql import (
    LINKS_CTE,
    META_CTE,
    PROFILES_CTE,
    PROJECTS_CTE,
)

MOST_VARIABLE_GENES = f"""
WITH {PROFILES_CTE}
SELECT gene_id,
       (row_number() OVER (ORDER BY round(var_samp(score), 9) DESC, gene_id))::INTEGER AS rank,
       avg(score) AS mean_norm, var_samp(score) AS variance,
       count(*) FILTER (counts > 0) AS n_detected
FROM profiles GROUP BY gene_id HAVING count(*) > 1 QUALIFY rank <= 200
"""

STAGE_PROFILES = f"""
WITH {PROFILES_CTE}, {META_CTE},
stages AS (SELECT DISTINCT file_id AS id, project_id, tumor_stage FROM meta)
SELECT project_id, tumor_stage, gene_id, count(*) AS n_ids, avg(score) AS mean_norm,
       min(score) AS min_norm, max(score) AS max_norm
FROM profiles JOIN stages USING (id) GROUP BY project_id, tumor_stage, gene_id
"""

PROJECT_MARKERS = f"""
WITH {PROFILES_CTE}, {PROJECTS_CTE},
members AS (SELECT project_id, gene_id, score FROM profiles JOIN projects USING (id)),
own AS (
    SELECT project_id, gene_id, count(*) AS n, avg(score) AS mean, var_samp(score) AS variance
    FROM members GROUP BY project_id, gene_id
),
rest AS (
    SELECT o.project_id, o.gene_id, count(*) AS n, avg(score) AS mean, var_samp(score) AS variance
    FROM own o JOIN members m ON m.gene_id = o.gene_id AND m.project_id <> o.project_id
    GROUP BY o.project_id, o.gene_id
),
contrasts AS (
    SELECT project_id, gene_id, o.mean - r.mean AS mean_diff,
           sqrt(o.variance / o.n + r.variance / r.n) AS divisor
    FROM own o JOIN rest r USING (project_id, gene_id)
)
SELECT project_id, gene_id,
       (row_number() OVER (PARTITION BY project_id
                           ORDER BY round(mean_diff / divisor, 6) DESC, gene_id))::INTEGER AS rank,
       mean_diff, mean_diff / divisor AS t_score
FROM contrasts WHERE divisor >= 1e-9 QUALIFY rank <= 20
"""

TUMOR_VS_NORMAL = f"""
WITH {PROFILES_CTE},
typed AS (
    SELECT DISTINCT project_id, case_id, file_id AS id, lower(trim(sample_type, ' ')) AS kind
    FROM sample_sheet WHERE project_id IS NOT NULL AND case_id IS NOT NULL
),
differences AS (
    SELECT project_id, gene_id,
           avg(score) FILTER (kind = 'tumor') - avg(score) FILTER (kind = 'normal') AS difference
    FROM profiles JOIN typed USING (id) GROUP BY project_id, case_id, gene_id
)
SELECT project_id, gene_id, count(*) AS n_cases, avg(difference) AS mean_diff,
       CASE WHEN stddev_samp(difference) >= 1e-9
            THEN avg(difference) * sqrt(count(*)) / stddev_samp(difference) END AS t_score
FROM differences WHERE difference IS NOT NULL GROUP BY project_id, gene_id
"""

AGE_TRENDS = f"""
WITH {PROFILES_CTE}, {LINKS_CTE},
ages AS (
    SELECT file_id AS id, min(try_cast(age_at_diagnosis AS DOUBLE)) / 365.25 AS age
    FROM links JOIN clinical ON case_id0 = case_id
    WHERE regexp_full_match(age_at_diagnosis, '[0-9]{{1,5}}') GROUP BY file_id
)
SELECT gene_id, count(age) AS n_ids,
       CASE WHEN min(age) < max(age) THEN regr_slope(score, age) END AS slope,
       CASE WHEN min(age) < max(age) AND min(score) < max(score) THEN corr(score, age) END
           AS correlation
FROM genes LEFT JOIN (FROM profiles JOIN ages USING (id)) USING (gene_id) GROUP BY gene_id
"""

BATCH_EFFECTS = f"""
WITH {PROFILES_CTE}, {PROJECTS_CTE},
batches AS (
    SELECT id, date_trunc('month', min(landed_at)) AS batch FROM gene_counts
    WHERE gene_id IS NOT NULL AND counts IS NOT NULL GROUP BY id
),
means AS (
    SELECT gene_id, project_id, batch, score,
           avg(score) OVER (PARTITION BY gene_id, project_id) AS project_mean,
           avg(score) OVER (PARTITION BY gene_id, project_id, batch) AS batch_mean
    FROM profiles JOIN projects USING (id) JOIN batches USING (id)
),
squares AS (
    SELECT gene_id, count(*) AS n_ids, count(DISTINCT (project_id, batch)) AS n_batches,
           count(DISTINCT project_id) AS n_projects,
           sum((batch_mean - project_mean) ** 2) AS among, sum((score - batch_mean) ** 2) AS rest
    FROM means GROUP BY gene_id
)
SELECT gene_id, n_ids,
       CASE WHEN among + rest >= 1e-9 THEN among / (among + rest) END AS batch_share,
       CASE WHEN rest >= 1e-9
            THEN among / nullif(n_batches - n_projects, 0) / (rest / (n_ids - n_batches))
       END AS f_score
FROM squares
"""

GENE_COVARIANCES = f"""
WITH {PROFILES_CTE},
centered AS (
    SELECT gene_id, list(gap ORDER BY id) AS gaps
    FROM (SELECT id, gene_id, score - avg(score) OVER (PARTITION BY gene_id) AS gap FROM profiles)
    GROUP BY gene_id
),
all_genes AS (FROM genes LEFT JOIN centered USING (gene_id))
SELECT a.gene_id AS gene_a, b.gene_id AS gene_b,
       list_dot_product(a.gaps, b.gaps) / nullif(len(a.gaps) - 1, 0) AS covariance
FROM all_genes a JOIN all_genes b ON a.gene_id <= b.gene_id
"""

COEXPRESSED_GENES = f"""
WITH {PROFILES_CTE},
shares AS (
    SELECT id, gene_id, greatest(counts, 0) AS reads,
           sum(greatest(counts, 0)) OVER (PARTITION BY id) AS total
    FROM filled QUALIFY total > 0
),
levels AS (SELECT id, gene_id, log2(1 + 1e6 * reads / total) AS level FROM shares),
centered AS (
    SELECT gene_id, list(gap ORDER BY id) AS gaps
    FROM (SELECT *, level - avg(level) OVER (PARTITION BY gene_id) AS gap FROM levels)
    GROUP BY gene_id HAVING min(level) < max(level)
),
pairs AS (
    SELECT a.gene_id, b.gene_id AS partner_id,
           round(list_cosine_similarity(a.gaps, b.gaps), 6) AS correlation
    FROM centered a JOIN centered b ON a.gene_id <> b.gene_id
)
SELECT gene_id, partner_id,
       (row_number() OVER (PARTITION BY gene_id
                           ORDER BY correlation DESC, partner_id))::INTEGER AS rank,
       correlation
FROM pairs QUALIFY rank <= 10
"""
