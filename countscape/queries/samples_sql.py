"""SQL equivalents of the queries in `samples`."""

from countscape.queries.shared_sql import (
    META_CTE,
    PACKED_CTE,
    PROFILES_CTE,
    PROJECTS_CTE,
    SUMS_CTE,
)

FIRST_COUNT_ROWS = """
SELECT (row_number() OVER (ORDER BY id, gene_id NULLS LAST, counts NULLS LAST))::INTEGER
           AS position,
       id, gene_id, counts
FROM gene_counts QUALIFY position <= 10
"""

STANDARDIZED_ROWS = """
SELECT id, gene_id, counts,
       (counts - avg(counts) OVER own) / nullif(stddev_samp(counts) OVER own, 0) AS counts_stand
FROM gene_counts WINDOW own AS (PARTITION BY id)
"""

ARRAY_PROBES = f"""
WITH {PACKED_CTE}
SELECT id, counts_arr[1] AS count_0, counts_arr[11] AS count_10, counts_arr[21] AS count_20,
       counts_arr[31] AS count_30, norm_counts_arr[1] AS norm_0, norm_counts_arr[11] AS norm_10,
       norm_counts_arr[21] AS norm_20, norm_counts_arr[31] AS norm_30
FROM packed
"""

ARRAY_EXTREMES = f"""
WITH {PACKED_CTE}
SELECT id, count(*)::INTEGER AS n_genes, max(counts) AS max_count, max(score) AS max_norm
FROM own_scores GROUP BY id
"""

TOP_GENES = f"""
WITH {SUMS_CTE}
SELECT id, gene_id,
       (row_number() OVER (PARTITION BY id ORDER BY counts DESC, gene_id))::INTEGER AS rank,
       counts, counts / sum(counts) OVER (PARTITION BY id) AS share
FROM sums WHERE counts > 0 QUALIFY rank <= 10
"""

SAMPLE_DEPTHS = f"""
WITH {SUMS_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY counts DESC) AS place FROM sums),
depths AS (
    SELECT id, count(*) AS n_genes, count(*) FILTER (counts > 0) AS n_detected,
           sum(counts) AS total, median(counts::DOUBLE) AS median_count,
           sum(counts) FILTER (place <= 20) AS top
    FROM ranked GROUP BY id
),
samples AS (
    SELECT id, count(*) AS n_rows, count(*) FILTER (gene_id IS NULL OR counts IS NULL) AS n_unusable
    FROM gene_counts GROUP BY id
)
SELECT id, n_rows, n_unusable, coalesce(n_genes, 0)::INTEGER AS n_genes,
       coalesce(n_detected, 0)::INTEGER AS n_detected, coalesce(total, 0)::BIGINT AS total_counts,
       median_count, top / nullif(total, 0) AS top_share,
       coalesce(total, 0) / nullif(median(coalesce(total, 0)::DOUBLE) OVER (), 0) AS depth_ratio
FROM samples LEFT JOIN depths USING (id)
"""

RUN_CONCORDANCE = """
WITH run_genes AS (
    SELECT id, landed_at, gene_id, sum(counts) AS own,
           sum(sum(counts)) OVER (PARTITION BY id, gene_id) - sum(counts) AS rest
    FROM gene_counts WHERE gene_id IS NOT NULL AND counts IS NOT NULL
    GROUP BY id, landed_at, gene_id
)
SELECT id, landed_at, row_number() OVER (PARTITION BY id ORDER BY landed_at) AS run_no,
       count(*)::INTEGER AS n_genes, sum(own)::BIGINT AS total_counts,
       CASE WHEN min(own) < max(own) AND min(rest) < max(rest) THEN corr(own, rest) END
           AS correlation
FROM run_genes GROUP BY id, landed_at QUALIFY count(*) OVER (PARTITION BY id) > 1
"""

GENE_SETS = f"""
WITH {PACKED_CTE},
gene_sets AS (
    SELECT gene_id AS genes, min(id) AS first_id, count(*) AS n_ids FROM packed GROUP BY gene_id
),
compared AS (
    SELECT *, first_value(genes) OVER (ORDER BY n_ids DESC, first_id) AS usual FROM gene_sets
)
SELECT first_id, n_ids, len(genes)::INTEGER AS n_genes,
       (len(usual) - len(list_intersect(usual, genes)))::INTEGER AS n_missing,
       (len(genes) - len(list_intersect(usual, genes)))::INTEGER AS n_extra
FROM compared
"""

NEAR_DUPLICATES = f"""
WITH {PROFILES_CTE}
SELECT a.id AS id_a, b.id AS id_b,
       list_cosine_similarity(a.features, b.features) AS correlation,
       a.counts_arr = b.counts_arr AS identical
FROM vectors a JOIN vectors b ON a.id < b.id WHERE correlation >= 0.995
"""

DUPLICATE_GROUPS = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({NEAR_DUPLICATES}),
{SUMS_CTE},
ties AS (SELECT id_a AS id, id_b AS other FROM pairs UNION SELECT id_b, id_a FROM pairs),
reach AS (
    SELECT id, id AS reached FROM ties
    UNION SELECT r.id, t.other FROM reach r JOIN ties t ON t.id = r.reached
),
members AS (SELECT id, min(reached) AS "group", count(*) AS n_members FROM reach GROUP BY id),
depths AS (SELECT id, sum(counts)::BIGINT AS total_counts FROM sums GROUP BY id)
SELECT *, row_number() OVER (PARTITION BY "group" ORDER BY total_counts DESC, id) = 1 AS keep
FROM members JOIN depths USING (id)
"""

PROJECT_OUTLIERS = f"""
WITH {PROFILES_CTE}, {PROJECTS_CTE},
gaps AS (
    SELECT id, project_id, score - avg(score) OVER (PARTITION BY project_id, gene_id) AS gap
    FROM profiles JOIN projects USING (id)
),
distances AS (
    SELECT id, project_id, round(sqrt(sum(gap * gap)), 4) AS distance
    FROM gaps GROUP BY id, project_id
),
quartiles AS (
    SELECT project_id, quantile_cont(distance, 0.25) AS q1, quantile_cont(distance, 0.75) AS q3
    FROM distances GROUP BY project_id
)
SELECT id, project_id, distance, q3 + 1.5 * (q3 - q1) AS fence, distance > fence AS is_outlier
FROM distances JOIN quartiles USING (project_id)
"""

SIZE_FACTORS = f"""
WITH {SUMS_CTE},
ratios AS (
    SELECT id, counts / exp(avg(ln(counts)) OVER (PARTITION BY gene_id)) AS ratio
    FROM sums WHERE counts > 0
)
SELECT id, count(*)::INTEGER AS n_genes, median(ratio) AS size_factor FROM ratios GROUP BY id
"""

QUANTILE_NORMALIZED = f"""
WITH {PROFILES_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY counts) AS place FROM filled),
targeted AS (SELECT *, avg(counts) OVER (PARTITION BY place) AS target FROM ranked),
tied AS (SELECT id, gene_id, avg(target) OVER (PARTITION BY id, counts) AS level FROM targeted)
SELECT id, list(level ORDER BY gene_id) AS normalized_arr FROM tied GROUP BY id
"""

DENSE_MATRIX = f"""
WITH {PROFILES_CTE}
SELECT id, list(counts ORDER BY gene_id) AS counts_arr,
       list(score ORDER BY gene_id) FILTER (score IS NOT NULL) AS norm_counts_arr
FROM cells GROUP BY id
"""

FEATURES_WITH_LABELS = f"""
WITH {PROFILES_CTE}, {META_CTE},
sample_labels AS (SELECT DISTINCT file_id AS id, project_id AS label FROM meta)
SELECT id, label, row_number() OVER (ORDER BY id, label) - 1 AS row_index, features
FROM sample_labels JOIN vectors USING (id)
"""

EXPORT_TOTALS = f"""
WITH {PROFILES_CTE}, {PROJECTS_CTE}
SELECT project_id, count(DISTINCT id) AS n_ids, count(DISTINCT gene_id)::INTEGER AS n_genes,
       count(*) FILTER (counts = 0) AS n_zeros, sum(counts)::BIGINT AS total_counts
FROM filled JOIN projects USING (id) GROUP BY project_id
"""
