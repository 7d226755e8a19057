"""SQL fragments shared by the reference queries (DuckDB dialect)."""

from __future__ import annotations


def sql_int(c: str) -> str:
    """The whole number written in a text value, else NULL."""
    return f"(CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END)"


def sql_num(c: str) -> str:
    """The number written in a text value, else NULL."""
    return (f"(CASE WHEN regexp_full_match({c}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
            f"THEN TRY_CAST(trim({c}) AS DOUBLE) END)")


def sql_norm(c: str) -> str:
    """A tag value's comparison form: lower-cased, trailing spaces removed."""
    return f"lower(rtrim({c}, ' '))"


def sql_ftag(file_expr: str, tag: int) -> str:
    """Scalar subquery: the smallest value of a file tag."""
    return f"(SELECT min(t.value) FROM file_tag t WHERE t.file_id = {file_expr} AND t.tag_id = {tag})"


def sql_stag(sample_expr: str, tag: int) -> str:
    """Scalar subquery: the smallest value of a sample tag."""
    return f"(SELECT min(t.value) FROM sample_tag t WHERE t.sample_id = {sample_expr} AND t.tag_id = {tag})"


def sql_fhas(file_expr: str, tag: int, cond: str = "TRUE") -> str:
    """EXISTS: the file has a value of the tag satisfying ``cond`` (over ``t.value``)."""
    return f"EXISTS (SELECT 1 FROM file_tag t WHERE t.file_id = {file_expr} AND t.tag_id = {tag} AND ({cond}))"


def sql_shas(sample_expr: str, tag: int, cond: str = "TRUE") -> str:
    return f"EXISTS (SELECT 1 FROM sample_tag t WHERE t.sample_id = {sample_expr} AND t.tag_id = {tag} AND ({cond}))"


def sql_superseded(file_expr: str) -> str:
    """EXISTS: the file is a storage-1 BAM with a CRAM at the same path."""
    return (f"EXISTS (SELECT 1 FROM catalog_file p JOIN catalog_file c ON c.full_path = replace(p.full_path, '.bam', '.cram') "
            f"WHERE p.id = {file_expr} AND p.storage = 1 AND c.storage = 1 AND contains(p.full_path, '.bam'))")


# The listing body as typed JSON, the valid fetches, and one row per listed object (a path
# repeated in one body kept once, the copy with the smaller size).
LISTING_JSON_TYPE = ('[{"collection":"VARCHAR","data_object":"VARCHAR","size":"VARCHAR",'
                     '"avus":[{"attribute":"VARCHAR","value":"VARCHAR"}]}]')

LISTED_SQL = f"""
SELECT * FROM (
  SELECT fetch_id, fetched_at, id_sample_lims, o.collection, o.data_object,
         o.collection || '/' || o.data_object AS full_path, {sql_int('o.size')} AS size, o.avus,
         CAST(coalesce(len(o.avus), 0) AS INTEGER) AS avu_count,
         NOT (coalesce(contains(o.collection, '/no_cal/'), FALSE) OR coalesce(contains(o.data_object, '#0.'), FALSE)
              OR coalesce(contains(o.data_object, '#0_'), FALSE)) AS admitted,
         pos
  FROM (SELECT fetch_id, fetched_at, id_sample_lims, unnest(j) AS o, unnest(range(len(j))) AS pos
        FROM (SELECT *, from_json(body, '{LISTING_JSON_TYPE}') AS j FROM listing
              WHERE json_valid(body) AND json_type(body) = 'ARRAY')))
QUALIFY row_number() OVER (PARTITION BY fetch_id, full_path ORDER BY size NULLS LAST, pos) = 1
"""

LATEST_FETCH_SQL = """
SELECT fetch_id, id_sample_lims FROM listing WHERE json_valid(body) AND json_type(body) = 'ARRAY'
QUALIFY row_number() OVER (PARTITION BY id_sample_lims ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

LATEST_ADMITTED_SQL = f"""
SELECT * FROM ({LISTED_SQL}) WHERE admitted AND fetch_id IN (SELECT fetch_id FROM ({LATEST_FETCH_SQL}))
"""


def sql_avu_int(objects: str, attribute: str) -> str:
    """The smallest integer value of one attribute among an object's AVUs (``objects`` has ``avus``)."""
    return f"(SELECT min({sql_int('a.value')}) FROM (SELECT unnest({objects}.avus) AS a) x WHERE a.attribute = '{attribute}')"


def sql_avu_min(objects: str, attribute: str) -> str:
    return f"(SELECT min(a.value) FROM (SELECT unnest({objects}.avus) AS a) x WHERE a.attribute = '{attribute}')"


FLOWCELL_RUN_SQL = """
SELECT f.*, (SELECT min(m.id_run) FROM lane_metrics m WHERE m.flowcell_barcode = f.flowcell_barcode) AS id_run
FROM lims_flowcell f
"""
