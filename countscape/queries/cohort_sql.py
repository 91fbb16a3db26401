"""Reference SQL for the queries in `cohort`."""

from countscape.queries.shared_sql import COUNTED_CTE, LINKS_CTE, META_CTE, PROJECTS_CTE
from countscape.schemas import LABEL_COLUMNS, STUDY_COLUMNS


def _unpivot_sql(columns: tuple[str, ...]) -> str:
    return f"unnest({list(columns)}) AS column_name, unnest([{', '.join(columns)}]) AS value"


def _join_audit_sql(name: str, left: str, right: str, join_keys: list[str]) -> str:
    join_condition = " AND ".join(f"l.{key} = r.{key}" for key in join_keys)
    duplicate_key_filter = f"""
        WHERE {" AND ".join(f"{key} IS NOT NULL" for key in join_keys)}
        GROUP BY {", ".join(join_keys)} HAVING count(*) > 1
    """
    return f"""
    SELECT '{name}' AS join_name,
           (SELECT count(*) FROM {left}) AS left_rows,
           (SELECT count(*) FROM {right}) AS right_rows,
           (SELECT count(*) FROM {left} l JOIN {right} r ON {join_condition}) AS out_rows,
           (SELECT count(*) FROM {left} l ANTI JOIN {right} r ON {join_condition}) AS left_unmatched,
           (SELECT count(*) FROM {right} r ANTI JOIN {left} l ON {join_condition}) AS right_unmatched,
           (SELECT count(*) FROM (SELECT 1 FROM {left} {duplicate_key_filter})) AS left_repeated_keys,
           (SELECT count(*) FROM (SELECT 1 FROM {right} {duplicate_key_filter})) AS right_repeated_keys
    """


PROJECT_SIZES = """
SELECT project_id, count(*) AS total_samples, count(DISTINCT case_id0) AS n_cases,
       (row_number() OVER (ORDER BY count(*) DESC, project_id NULLS LAST))::INTEGER AS position
FROM clinical GROUP BY project_id
"""

FILE_CASE_LINKS = f"WITH {LINKS_CTE} SELECT * FROM links"

STUDY_RECORDS = f"SELECT DISTINCT {', '.join(STUDY_COLUMNS)} FROM clinical"

INPUT_FILES = "SELECT file.* FROM (SELECT unnest(analysis.input_files) AS file FROM file_metadata)"

INPUT_VOLUME = f"""
WITH {PROJECTS_CTE},
files AS (
    SELECT id, file.*
    FROM (SELECT file_id AS id, unnest(analysis.input_files) AS file FROM file_metadata)
)
SELECT project_id, data_format, platform, count(*) AS n_inputs, count(file_size) AS n_sized,
       sum(file_size)::BIGINT AS total_bytes, max(file_size) AS max_bytes,
       median(file_size::DOUBLE) AS median_bytes
FROM files LEFT JOIN projects USING (id) GROUP BY project_id, data_format, platform
"""

CLINICAL_CONFLICTS = f"""
SELECT case_id0, column_name, list_sort(list_distinct(list(value))) AS found_values,
       bool_or(value IS NULL) AS has_null, count(*) AS n_variants
FROM (SELECT case_id0, {_unpivot_sql(STUDY_COLUMNS[1:])} FROM ({STUDY_RECORDS}))
WHERE case_id0 IS NOT NULL GROUP BY case_id0, column_name
HAVING count(DISTINCT value) + bool_or(value IS NULL)::INTEGER > 1
"""

CLINICAL_COMPLETENESS = f"""
SELECT project_id, column_name, count(DISTINCT case_id0) AS n_cases,
       count(DISTINCT case_id0)
           FILTER (lower(trim(value, ' ')) NOT IN ('', '--', 'not reported')) AS n_known,
       n_known / n_cases AS known_share
FROM (SELECT case_id0, project_id, {_unpivot_sql(STUDY_COLUMNS[2:])} FROM clinical)
WHERE case_id0 IS NOT NULL GROUP BY project_id, column_name
"""

LABEL_COUNTS = f"""
WITH {META_CTE}, {COUNTED_CTE}
SELECT column_name, value AS label, count(*) AS n_rows, count(DISTINCT file_id) AS n_ids
FROM (SELECT file_id, {_unpivot_sql(LABEL_COLUMNS)} FROM meta JOIN counted ON id = file_id)
GROUP BY column_name, value
"""

JOIN_AUDIT = f"""
WITH {META_CTE}, {COUNTED_CTE},
link_cases AS (SELECT case_id AS case_id0 FROM links),
counted_files AS (SELECT id AS file_id FROM counted)
{_join_audit_sql("case", "records", "link_cases", ["case_id0"])}
UNION ALL {_join_audit_sql("sheet", "linked", "sample_sheet", ["file_id", "project_id"])}
UNION ALL {_join_audit_sql("gold", "meta", "counted_files", ["file_id"])}
"""

GOLD_ATTRITION = f"""
WITH {META_CTE}, {COUNTED_CTE},
gold AS (SELECT file_id AS id, count(*) AS n FROM meta GROUP BY file_id)
SELECT id,
       CASE WHEN NOT EXISTS (FROM file_metadata WHERE file_id = id) THEN 'no_metadata'
            WHEN NOT EXISTS (FROM links WHERE file_id = id AND case_id IS NOT NULL)
                THEN 'no_case_link'
            WHEN NOT EXISTS (FROM linked WHERE file_id = id) THEN 'no_clinical'
            WHEN NOT EXISTS (FROM sample_sheet WHERE file_id = id) THEN 'no_sheet_row'
            WHEN n IS NULL THEN 'project_mismatch' ELSE 'in_gold' END AS outcome,
       coalesce(n, 0) AS n_gold_rows
FROM counted LEFT JOIN gold USING (id)
"""
