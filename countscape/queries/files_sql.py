"""Reference SQL for the queries in `files`, excluding those that read gzip files."""

_LANDED_CTE = """
landed AS (
    SELECT path, nullif(regexp_extract(path, '^expression/([^/]+)/', 1), '') AS id,
           octet_length(content) AS size, md5(content) AS md5
    FROM landed_files
)"""

MANIFEST_ENTRIES = "SELECT id, filename, md5, size, state FROM file_manifest"

DOWNLOADED_FILES = """
SELECT m.id, p.filename, CASE WHEN p.id IS NULL THEN 'unavailable' ELSE 'landed' END AS status,
       octet_length(p.content) AS size, md5(p.content) AS md5
FROM (SELECT DISTINCT id FROM file_manifest WHERE id IS NOT NULL) m
LEFT JOIN portal_files p ON p.id = m.id
"""

RESUMED_IDS = f"""
WITH {_LANDED_CTE},
kept AS (SELECT id, count(*) AS n_files, sum(size) AS n_bytes FROM landed GROUP BY id),
served AS (
    SELECT id, count(*) AS n_files, sum(octet_length(content)) AS n_bytes
    FROM portal_files GROUP BY id
)
SELECT m.id,
       CASE WHEN k.id IS NOT NULL THEN 'kept' WHEN s.id IS NOT NULL THEN 'fetched'
            ELSE 'unavailable' END AS action,
       coalesce(k.n_files, s.n_files, 0) AS n_files,
       coalesce(k.n_bytes, s.n_bytes, 0)::BIGINT AS n_bytes
FROM (SELECT DISTINCT id FROM file_manifest) m
LEFT JOIN kept k ON k.id = m.id LEFT JOIN served s ON s.id = m.id
"""

REPAIRED_FILES = f"""
WITH {_LANDED_CTE},
checked AS (
    SELECT m.id, m.filename, min(l.md5) AS old_md5, min(md5(p.content)) AS new_md5,
           bool_or(coalesce(m.size, l.size) = l.size
                   AND coalesce(lower(m.md5), l.md5) = l.md5) AS old_is_good,
           bool_or(coalesce(m.size, octet_length(p.content)) = octet_length(p.content)
                   AND coalesce(lower(m.md5), md5(p.content)) = md5(p.content)) AS new_is_good
    FROM file_manifest m
    LEFT JOIN landed l ON l.path = 'expression/' || m.id || '/' || m.filename
    LEFT JOIN portal_files p ON p.id = m.id AND p.filename = m.filename
    WHERE m.id IS NOT NULL AND m.filename IS NOT NULL
    GROUP BY m.id, m.filename
)
SELECT id, filename,
       CASE WHEN old_is_good THEN 'kept' WHEN new_is_good AND old_md5 IS NULL THEN 'added'
            WHEN new_is_good THEN 'replaced' ELSE 'failed' END AS action,
       CASE WHEN old_is_good THEN old_md5 WHEN new_is_good THEN new_md5 ELSE old_md5 END AS md5
FROM checked
"""

LANDED_FILE_LIST = r"""
SELECT path, CASE WHEN len(parts) >= 3 THEN parts[2] END AS id, parts[-1] AS name,
       octet_length(content) AS size,
       regexp_full_match(path, 'expression/[^/]+/[^/]*\.counts\.gz') AS is_count_file
FROM (SELECT *, string_split(path, '/') AS parts FROM landed_files)
"""

RECONCILED_IDS = f"""
WITH {_LANDED_CTE},
listed AS (SELECT id, count(*) AS n FROM file_manifest GROUP BY id),
folders AS (SELECT id, count(*) AS n FROM landed WHERE id IS NOT NULL GROUP BY id)
SELECT coalesce(m.id, f.id) AS id,
       CASE WHEN f.n IS NULL THEN 'missing' WHEN m.n IS NULL THEN 'unlisted'
            ELSE 'landed' END AS status,
       coalesce(m.n, 0) AS n_manifest_rows, coalesce(f.n, 0) AS n_files
FROM listed m FULL JOIN folders f ON f.id = m.id
"""

VERIFIED_FILES = f"""
WITH {_LANDED_CTE}
SELECT m.*, l.size AS found_size, l.md5 AS found_md5,
       CASE WHEN l.path IS NULL THEN 'missing' WHEN m.size <> l.size THEN 'size_mismatch'
            WHEN lower(m.md5) <> l.md5 THEN 'md5_mismatch' ELSE 'ok' END AS status
FROM (SELECT DISTINCT id, filename, md5, size FROM file_manifest) m
LEFT JOIN landed l ON l.path = 'expression/' || m.id || '/' || m.filename
"""

DUPLICATE_FILES = r"""
WITH files AS (
    SELECT path, split_part(path, '/', 2) AS id, modified_at, content FROM landed_files
    WHERE regexp_full_match(path, 'expression/[^/]+/[^/]*\.counts\.gz')
          AND octet_length(content) > 0
)
SELECT path, id, first_value(path) OVER (same ORDER BY modified_at, path) AS first_path,
       count(*) OVER same AS n_copies, count(DISTINCT id) OVER same AS n_ids,
       row_number() OVER (PARTITION BY content, id ORDER BY modified_at, path) > 1 AS doubles_counts
FROM files WINDOW same AS (PARTITION BY content) QUALIFY n_copies > 1
"""
