"""Common table expressions (CTEs) shared by several SQL queries."""

from countscape.schemas import STUDY_COLUMNS

PROJECTS_CTE = """
projects AS (
    SELECT file_id AS id, min(project_id) AS project_id FROM sample_sheet
    WHERE file_id IS NOT NULL AND project_id IS NOT NULL GROUP BY file_id
)"""

LINKS_CTE = """
links AS (
    SELECT DISTINCT file_id, entity.case_id AS case_id
    FROM (SELECT file_id, unnest(associated_entities) AS entity FROM file_metadata)
)"""

META_CTE = f"""
{LINKS_CTE},
records AS (SELECT DISTINCT {", ".join(STUDY_COLUMNS)} FROM clinical),
linked AS (SELECT l.file_id, r.* FROM records r JOIN links l ON l.case_id = r.case_id0),
meta AS (
    SELECT l.file_id, l.project_id, l.* EXCLUDE (file_id, project_id),
           s.case_id, s.sample_type, s.sample_id
    FROM linked l JOIN sample_sheet s ON s.file_id = l.file_id AND s.project_id = l.project_id
)"""

COUNTED_CTE = (
    "counted AS (SELECT DISTINCT id FROM gene_counts WHERE gene_id IS NOT NULL)"
)

# Per-sample arrays of only the genes present in that sample, including those with a null count.
PACKED_CTE = """
own_sums AS (
    SELECT id, gene_id, sum(counts)::BIGINT AS counts FROM gene_counts
    WHERE gene_id IS NOT NULL GROUP BY id, gene_id
),
own_scores AS (
    SELECT *, (counts - avg(counts) OVER own) / nullif(stddev_samp(counts) OVER own, 0) AS score
    FROM own_sums WINDOW own AS (PARTITION BY id)
),
packed AS (
    SELECT id, list(score ORDER BY s.gene_id) AS norm_counts_arr,
           list(s.gene_id ORDER BY s.gene_id) AS gene_id,
           list(counts ORDER BY s.gene_id) AS counts_arr
    FROM own_scores s GROUP BY id
)"""

SUMS_CTE = """
sums AS (
    SELECT id, gene_id, sum(counts)::BIGINT AS counts FROM gene_counts
    WHERE gene_id IS NOT NULL AND counts IS NOT NULL GROUP BY id, gene_id
)"""

# The dense matrix in long format; `profiles` excludes zero-variance samples.
PROFILES_CTE = f"""
{SUMS_CTE},
genes AS (SELECT DISTINCT gene_id FROM sums),
slots AS (
    SELECT id, unnest((SELECT list(gene_id) FROM genes)) AS gene_id
    FROM (SELECT DISTINCT id FROM sums)
),
filled AS (
    SELECT id, gene_id, coalesce(counts, 0) AS counts FROM slots LEFT JOIN sums USING (id, gene_id)
),
cells AS (
    SELECT *, (counts - avg(counts) OVER own) / nullif(stddev_samp(counts) OVER own, 0) AS score
    FROM filled WINDOW own AS (PARTITION BY id)
),
profiles AS (SELECT * FROM cells WHERE score IS NOT NULL),
vectors AS (
    SELECT id, list(score ORDER BY gene_id) AS features, list(counts ORDER BY gene_id) AS counts_arr
    FROM profiles GROUP BY id
)"""
