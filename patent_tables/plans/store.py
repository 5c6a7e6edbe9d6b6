"""Jobs over the seed lists and the stored tables: cleaning, resume, views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analytics as A
from ..operators import frontier as R
from ..operators import pages as P
from ..operators import records as C
from ..operators import seeds as S
from ..operators import store_views as V
from ..operators.positions import with_ids
from ..sources.tables import CITATION_TABLES, STORED_TABLES, read_table
from ..session import materialize

# Address of the patent pages the outside fetcher loads.
DEFAULT_BASE_URL = "https://patents.google.com"


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def _tables(spark, folder, names):
    return {n: _t(spark, folder, n) for n in names}


# Seeds ----------------------------------------------------------------------


def clean_seeds_us(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy US seeds: first line per raw number, numeric keys, newest year first, positioned."""
    return S.clean_us(_t(spark, folder, "us_numbers"))


def clean_seeds_us_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy US seeds cleaned the older way: raw number text kept as the key."""
    return S.clean_us_basic(_t(spark, folder, "us_numbers"))


def clean_seeds_nl(spark: SparkSession, folder: str) -> DataFrame:
    """Dutch seeds as NL publication keys, positioned in file order."""
    return S.clean_nl(_t(spark, folder, "nl_numbers"))


def slice_seeds(spark: SparkSession, folder: str, lo: int = 130, hi: int = 140) -> DataFrame:
    """Positions [lo, hi) of the cleaned US list: one worker's share."""
    return S.slice_seeds(clean_seeds_us(spark, folder), lo, hi)


def check_seeds_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Seed lines with a missing, repeated or mismatching key."""
    return S.check_keyed(_t(spark, folder, "keyed_numbers"))


# Resume ---------------------------------------------------------------------


def pending_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Seed lines still to fetch: keys without a found stored row."""
    keyed = _t(spark, folder, "keyed_numbers")
    return R.pending_lines(keyed, _t(spark, folder, "patent_datas")).select("line_no", R.KEY)


def pending_seeds_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Seed lines still to fetch when any tombstone keeps a key pending."""
    keyed = _t(spark, folder, "keyed_numbers")
    return R.pending_lines(keyed, _t(spark, folder, "patent_datas"), strict=True).select(
        "line_no", R.KEY
    )


def skip_existing_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned US seeds whose key has no stored row at all."""
    cleaned = clean_seeds_us(spark, folder)
    return R.skip_existing(cleaned, _t(spark, folder, "patent_datas")).select("pos", R.KEY)


def fetch_worklist(
    spark: SparkSession, folder: str, base: str = DEFAULT_BASE_URL, shards: int = 4
) -> DataFrame:
    """Pages an outside fetcher loads next: pending lines with position, shard and address."""
    return R.worklist(_t(spark, folder, "keyed_numbers"), _t(spark, folder, "patent_datas"), base, shards)


def frontier_counts(spark: SparkSession, folder: str, shards: int = 4) -> DataFrame:
    """All seed lines, pending lines, and pending lines per shard."""
    keyed = _t(spark, folder, "keyed_numbers")
    work = R.worklist(keyed, _t(spark, folder, "patent_datas"), DEFAULT_BASE_URL, shards)
    return R.frontier_counts(keyed, work, shards)


def shard_progress(spark: SparkSession, folder: str, shards: int = 4) -> DataFrame:
    """Per shard of the fetch work list: its lines, how many have captures,
    and how their keys resolve, to see which outside fetcher lags."""
    work = fetch_worklist(spark, folder, DEFAULT_BASE_URL, shards).select("line_no", R.KEY, "shard")
    caps = _t(spark, folder, "captures").join(work.select(R.KEY).distinct(), R.KEY, "left_semi")
    resolved = P.resolve_attempts(P.with_outcome(P.locate_pages(caps))).select(R.KEY, "outcome")
    joined = work.join(resolved, R.KEY, "left")
    outcome = F.col("outcome")
    return joined.groupBy("shard").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(outcome).alias("captured"),
        F.count(F.when(outcome == F.lit("ok"), F.lit(1))).alias("found"),
        F.count(F.when(outcome == F.lit("not_found"), F.lit(1))).alias("not_found"),
        F.count(F.when(outcome.isNull() | (outcome == F.lit("pending")), F.lit(1))).alias("pending"),
    )


def stored_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every key with any stored row."""
    return R.stored_keys(_t(spark, folder, "patent_datas"))


def done_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys stored as found, with their count of found rows."""
    return R.done_keys(_t(spark, folder, "patent_datas"))


def not_found_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys with tombstones, their count, and whether they were found later."""
    return R.not_found_keys(_t(spark, folder, "patent_datas"))


def attach_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each pending seed line with each captured page of its key."""
    pending = R.pending_lines(_t(spark, folder, "keyed_numbers"), _t(spark, folder, "patent_datas"))
    return R.attach_pages(pending, _t(spark, folder, "captures"))


def _unstored_captures(spark, folder):
    """Captures of keys without a found stored row: the only ones that can
    give new rows, so the others are dropped before the parse."""
    done = R.done_key_set(_t(spark, folder, "patent_datas"))
    return _t(spark, folder, "captures").join(done, R.KEY, "left_anti")


def new_rows_only(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved keys the store does not hold yet, as patent or tombstone."""
    resolved = P.resolve_attempts(P.with_outcome(P.locate_pages(_unstored_captures(spark, folder))))
    return R.new_rows_only(resolved, _t(spark, folder, "patent_datas"))


# Rows for the store ---------------------------------------------------------


def _new_rows(spark, folder):
    located = materialize(P.with_outcome(P.locate_pages(_unstored_captures(spark, folder))), "located")
    resolved = P.resolve_attempts(located)
    new = R.new_rows_only(resolved, _t(spark, folder, "patent_datas"))
    return located, resolved, new


def tombstone_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows recording new not-found keys."""
    resolved = P.resolve_attempts(P.with_outcome(P.locate_pages(_unstored_captures(spark, folder))))
    new = R.new_rows_only(resolved, _t(spark, folder, "patent_datas"))
    return C.tombstone_rows(new, C.original_numbers(_t(spark, folder, "keyed_numbers")))


def patent_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ten-column text rows of newly found patents."""
    located, resolved, new = _new_rows(spark, folder)
    pages = P.chosen_pages(located, resolved, "ok")
    return C.patent_rows(pages, new, C.original_numbers(_t(spark, folder, "keyed_numbers")))


def compat_citation_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Text rows for the three citation tables of newly found patents."""
    located, resolved, new = _new_rows(spark, folder)
    wanted = new.where(F.col("kind") == F.lit("patent")).select(R.KEY)
    pages = P.chosen_pages(located, resolved, "ok").join(wanted, R.KEY, "left_semi")
    return P.compat_citation_rows(pages)


def recovered_tombstones(spark: SparkSession, folder: str) -> DataFrame:
    """Keys stored only as not found whose captures now resolve ok: the
    tombstones the next ingest supersedes, with the capture that recovers
    each and how many tombstones it has."""
    tombstoned = R.not_found_keys(_t(spark, folder, "patent_datas")).where(~F.col("recovered"))
    located = P.with_outcome(P.locate_pages(_t(spark, folder, "captures").join(tombstoned, R.KEY, "left_semi")))
    resolved = P.resolve_attempts(located).where(F.col("outcome") == F.lit("ok"))
    return tombstoned.join(resolved, R.KEY).select(R.KEY, "tombstones", "capture_id")


# Store views ----------------------------------------------------------------


def current_patents(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per stored key: found rows win over tombstones."""
    return V.current_patents(_t(spark, folder, "patent_datas"))


def typed_patents(spark: SparkSession, folder: str) -> DataFrame:
    """Stored patent rows with integer counts and a tombstone flag."""
    return V.typed_patents(_t(spark, folder, "patent_datas"))


def typed_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Stored citation rows with a real date and a placeholder flag."""
    return V.typed_citations(_t(spark, folder, "patent_citations"), _t(spark, folder, "data_cited_by"))


def citation_origin_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored citation rows whose origin disagrees with the marker in the number."""
    return V.citation_origin_check(
        _t(spark, folder, "patent_citations"), _t(spark, folder, "data_cited_by")
    )


def dedupe_stored_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Citation rows stored more than once, collapsed to one row each."""
    return V.dedupe_stored_citations(_tables(spark, folder, CITATION_TABLES))


def orphan_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Citation rows whose key has no found patent row."""
    return V.orphan_citations(_t(spark, folder, "patent_datas"), _tables(spark, folder, CITATION_TABLES))


def patents_missing_citations(spark: SparkSession, folder: str) -> DataFrame:
    """Found patents with no rows at all in a citation table."""
    return V.patents_missing_citations(
        _t(spark, folder, "patent_datas"), _tables(spark, folder, CITATION_TABLES)
    )


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each stored table."""
    return V.table_counts(_tables(spark, folder, STORED_TABLES))


def match_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored database and table with its latest export's status."""
    return V.match_exports(_tables(spark, folder, STORED_TABLES), _t(spark, folder, "export_log"))


def export_ids(spark: SparkSession, folder: str, start: int = 1) -> DataFrame:
    """Gap-free export numbers of the backward-citation rows."""
    rows = _t(spark, folder, "patent_citations").select("id", R.KEY)
    return with_ids(rows, [R.KEY, "id"], start=start, name="export_id").select("id", "export_id")


# Citation analyses ----------------------------------------------------------


def most_cited_patents(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    """The most cited numbers by distinct citing patents, ranked."""
    return A.most_cited(_t(spark, folder, "patent_citations"), top)


def citation_origin_share(spark: SparkSession, folder: str) -> DataFrame:
    """Backward citations per patent by origin, and the examiner share."""
    return A.origin_share(_t(spark, folder, "patent_citations"))


def assignee_citation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Backward and forward citation rows per assignee."""
    return A.assignee_counts(_t(spark, folder, "patent_citations"), _t(spark, folder, "data_cited_by"))


def citation_count_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Announced citation totals of found patents against their stored rows."""
    return A.count_consistency(
        _t(spark, folder, "patent_datas"),
        _t(spark, folder, "patent_citations"),
        _t(spark, folder, "data_cited_by"),
    )


def approx_distinct_cited(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct cited numbers per source database."""
    return A.approx_distinct_cited(_t(spark, folder, "patent_citations"))


def approx_citations_per_patent_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of citations per patent."""
    return A.citations_per_patent_quantiles(_t(spark, folder, "patent_citations"))


def citation_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of every patent in the backward-citation graph."""
    return A.pagerank(_t(spark, folder, "patent_citations"))


def citation_date_span(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest valid citation date of each patent, per direction."""
    return A.citation_date_span(_t(spark, folder, "patent_citations"), _t(spark, folder, "data_cited_by"))


def citation_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected families of the citation graph, labelled by their smallest node."""
    edges = A.citation_graph_edges(_t(spark, folder, "patent_citations"), _t(spark, folder, "data_cited_by"))
    return A.connected_components(edges)



# Expected results stated in SQL (DuckDB, tables registered as views under their names) --------
#
# Each statement states a job's result directly, as an independent check of
# the job; ``PY_WS`` stands for the 29 white-space characters of py_strip.

def _py_ws_sql() -> str:
    from ..functions.text import PY_WHITESPACE

    return "(" + " || ".join(f"chr({ord(c)})" for c in PY_WHITESPACE) + ")"


PY_WS = _py_ws_sql()
NA_TOKENS_SQL = "('NA','N/A','n/a','NaN','nan','-NaN','-nan','NULL','null','None','<NA>','#N/A','#NA')"
NUMBER_SQL = (
    "CASE WHEN regexp_full_match(trim({c}, " + PY_WS + "), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"
    " THEN CAST(trunc(TRY_CAST(trim({c}, " + PY_WS + ") AS DOUBLE)) AS BIGINT) END"
)

STORED_KEYS_SQL = "SELECT DISTINCT publication_number FROM patent_datas"

DONE_KEYS_SQL = """
SELECT publication_number, count(*) AS good_rows
FROM patent_datas WHERE status <> '404' GROUP BY publication_number
"""

NOT_FOUND_KEYS_SQL = """
SELECT publication_number,
       count(*) FILTER (WHERE status = '404') AS tombstones,
       bool_or(status IS DISTINCT FROM '404') AS recovered
FROM patent_datas GROUP BY publication_number
HAVING count(*) FILTER (WHERE status = '404') > 0
"""

PENDING_SEEDS_SQL = """
SELECT line_no, publication_number FROM keyed_numbers k
WHERE publication_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM patent_datas p
                  WHERE p.publication_number = k.publication_number AND p.status <> '404')
"""

PENDING_SEEDS_STRICT_SQL = """
WITH done AS (
  SELECT publication_number FROM patent_datas GROUP BY publication_number
  HAVING NOT bool_or(status = '404'))
SELECT line_no, publication_number FROM keyed_numbers k
WHERE publication_number IS NOT NULL
  AND publication_number NOT IN (SELECT publication_number FROM done)
"""

CURRENT_PATENTS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY publication_number
                               ORDER BY (status = '404'), id) AS rn,
         count(*) OVER (PARTITION BY publication_number) AS copies
  FROM patent_datas)
SELECT publication_number, id, status, source_db, status = '404' AS is_tombstone, copies
FROM ranked WHERE rn = 1
"""

TYPED_PATENTS_SQL = """
SELECT id, publication_number,
  CASE WHEN regexp_full_match(total_number_of_claims, '[0-9]+') THEN TRY_CAST(total_number_of_claims AS INTEGER) END AS claims_count,
  CASE WHEN regexp_full_match(total_cited_by, '[0-9]+') THEN TRY_CAST(total_cited_by AS INTEGER) END AS cited_by_count,
  CASE WHEN regexp_full_match(total_patent_citations, '[0-9]+') THEN TRY_CAST(total_patent_citations AS INTEGER) END AS citations_count,
  coalesce(status = '404', false) AS is_tombstone
FROM patent_datas
"""

TYPED_CITATIONS_SQL = """
WITH rows AS (
  SELECT 'patent_citations' AS table_name, * FROM patent_citations
  UNION ALL SELECT 'data_cited_by', * FROM data_cited_by)
SELECT table_name, id,
  CASE WHEN regexp_full_match(publication_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(publication_date AS DATE) END AS publication_date_value,
  coalesce(patent_citation = '0' AND publication_date = '0' AND assignee = '0' AND title = '0', false) AS is_placeholder
FROM rows
"""

CITATION_ORIGIN_CHECK_SQL = """
WITH rows AS (
  SELECT 'patent_citations' AS table_name, id, patent_citation, cited_by FROM patent_citations
  UNION ALL SELECT 'data_cited_by', id, patent_citation, cited_by FROM data_cited_by),
e AS (
  SELECT *, CASE WHEN contains(coalesce(patent_citation, ''), '*') THEN 'examiner'
                 WHEN contains(coalesce(patent_citation, ''), chr(8224)) THEN 'third_party'
                 WHEN contains(coalesce(patent_citation, ''), chr(8225)) THEN 'family_to_family'
                 ELSE '' END AS expected
  FROM rows)
SELECT table_name, id, patent_citation, cited_by, expected FROM e
WHERE cited_by IS DISTINCT FROM expected
"""

DEDUPE_STORED_CITATIONS_SQL = """
SELECT 'patent_citations' AS table_name, min(id) AS id, publication_number, count(*) AS copies
FROM patent_citations
GROUP BY publication_number, patent_citation, publication_date, assignee, title, cited_by, source_db
UNION ALL
SELECT 'data_cited_by', min(id), publication_number, count(*) FROM data_cited_by
GROUP BY publication_number, patent_citation, publication_date, assignee, title, cited_by, source_db
UNION ALL
SELECT 'non_patent_citations', min(id), publication_number, count(*) FROM non_patent_citations
GROUP BY publication_number, patent_citation, publication_date, assignee, title, source_db
"""

ORPHAN_CITATIONS_SQL = """
WITH rows AS (
  SELECT 'patent_citations' AS table_name, id, publication_number FROM patent_citations
  UNION ALL SELECT 'non_patent_citations', id, publication_number FROM non_patent_citations
  UNION ALL SELECT 'data_cited_by', id, publication_number FROM data_cited_by)
SELECT * FROM rows r WHERE NOT EXISTS (
  SELECT 1 FROM patent_datas p WHERE p.publication_number = r.publication_number AND p.status <> '404')
"""

PATENTS_MISSING_CITATIONS_SQL = """
WITH done AS (SELECT DISTINCT publication_number FROM patent_datas WHERE status <> '404'),
present AS (
  SELECT DISTINCT 'patent_citations' AS table_name, publication_number FROM patent_citations
  UNION SELECT DISTINCT 'non_patent_citations', publication_number FROM non_patent_citations
  UNION SELECT DISTINCT 'data_cited_by', publication_number FROM data_cited_by),
names AS (SELECT unnest(['patent_citations', 'non_patent_citations', 'data_cited_by']) AS table_name)
SELECT d.publication_number, n.table_name FROM done d, names n
WHERE NOT EXISTS (SELECT 1 FROM present p
                  WHERE p.table_name = n.table_name AND p.publication_number = d.publication_number)
"""

TABLE_COUNTS_SQL = """
SELECT 'patent_datas' AS table_name, count(*) AS rows FROM patent_datas
UNION ALL SELECT 'patent_citations', count(*) FROM patent_citations
UNION ALL SELECT 'non_patent_citations', count(*) FROM non_patent_citations
UNION ALL SELECT 'data_cited_by', count(*) FROM data_cited_by
"""

MATCH_EXPORTS_SQL = """
WITH dbs AS (
  SELECT source_db FROM patent_datas UNION SELECT source_db FROM patent_citations
  UNION SELECT source_db FROM non_patent_citations UNION SELECT source_db FROM data_cited_by),
names AS (SELECT unnest(['patent_datas', 'patent_citations', 'non_patent_citations', 'data_cited_by']) AS table_name),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY source_db, table_name
                               ORDER BY finished_at DESC, export_id DESC) AS rn
  FROM export_log)
SELECT d.source_db, n.table_name,
  CASE WHEN l.export_id IS NULL THEN 'missing' WHEN l.status IS NULL THEN 'interrupted' ELSE l.status END AS last_status,
  l.export_id AS last_export_id
FROM dbs d CROSS JOIN names n
LEFT JOIN latest l ON l.source_db = d.source_db AND l.table_name = n.table_name AND l.rn = 1
"""

EXPORT_IDS_SQL = """
SELECT id, row_number() OVER (ORDER BY publication_number, id) AS export_id FROM patent_citations
"""

MOST_CITED_PATENTS_SQL = """
WITH c AS (
  SELECT DISTINCT publication_number,
         translate(patent_citation, '*' || chr(8224) || chr(8225) || PY_WS, '') AS cited
  FROM patent_citations WHERE patent_citation IS NOT NULL AND patent_citation <> '0'),
n AS (SELECT cited, count(*) AS citing_patents FROM c GROUP BY cited)
SELECT CAST(row_number() OVER (ORDER BY citing_patents DESC, cited COLLATE "C") AS INTEGER) AS rank,
       cited AS cited_number, citing_patents
FROM n ORDER BY citing_patents DESC, cited COLLATE "C" LIMIT 100
""".replace("PY_WS", PY_WS)

CITATION_ORIGIN_SHARE_SQL = """
WITH r AS (
  SELECT DISTINCT publication_number, patent_citation, publication_date, assignee, title, cited_by, source_db
  FROM patent_citations WHERE patent_citation IS NULL OR patent_citation <> '0')
SELECT publication_number, count(*) AS citations,
  count(*) FILTER (WHERE cited_by = 'examiner') AS examiner,
  count(*) FILTER (WHERE cited_by = 'third_party') AS third_party,
  count(*) FILTER (WHERE cited_by = 'family_to_family') AS family_to_family,
  count(*) FILTER (WHERE cited_by IS NULL OR cited_by NOT IN ('examiner', 'third_party', 'family_to_family')) AS unmarked,
  count(*) FILTER (WHERE cited_by = 'examiner') / count(*) AS examiner_share
FROM r GROUP BY publication_number
"""

ASSIGNEE_CITATION_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT publication_number, patent_citation, publication_date, assignee, title, cited_by, source_db FROM patent_citations),
f AS (SELECT DISTINCT publication_number, patent_citation, publication_date, assignee, title, cited_by, source_db FROM data_cited_by),
rows AS (
  SELECT 'b' AS side, publication_number, trim(assignee, PY_WS) AS a FROM b
  UNION ALL SELECT 'f', publication_number, trim(assignee, PY_WS) FROM f)
SELECT a AS assignee, count(*) FILTER (WHERE side = 'b') AS backward_rows,
       count(*) FILTER (WHERE side = 'f') AS forward_rows,
       count(DISTINCT publication_number) AS patents
FROM rows WHERE a IS NOT NULL AND a NOT IN ('', '0') GROUP BY a
""".replace("PY_WS", PY_WS)

CITATION_COUNT_CONSISTENCY_SQL = """
WITH g AS (
  SELECT *, row_number() OVER (PARTITION BY publication_number ORDER BY id) AS rn
  FROM patent_datas WHERE status <> '404'),
b AS (SELECT publication_number, count(*) AS n FROM (
        SELECT DISTINCT publication_number, patent_citation, publication_date, assignee, title, cited_by, source_db
        FROM patent_citations WHERE patent_citation IS NULL OR patent_citation <> '0') GROUP BY 1),
f AS (SELECT publication_number, count(*) AS n FROM (
        SELECT DISTINCT publication_number, patent_citation, publication_date, assignee, title, cited_by, source_db
        FROM data_cited_by WHERE patent_citation IS NULL OR patent_citation <> '0') GROUP BY 1)
SELECT g.publication_number,
  CASE WHEN regexp_full_match(total_patent_citations, '[0-9]+') THEN TRY_CAST(total_patent_citations AS INTEGER) END AS claimed_backward,
  coalesce(b.n, 0) AS stored_backward,
  CASE WHEN regexp_full_match(total_cited_by, '[0-9]+') THEN TRY_CAST(total_cited_by AS INTEGER) END AS claimed_forward,
  coalesce(f.n, 0) AS stored_forward
FROM g LEFT JOIN b USING (publication_number) LEFT JOIN f USING (publication_number)
WHERE g.rn = 1
"""

CHECK_SEEDS_KEYED_SQL = """
WITH k AS (
  SELECT *, min(line_no) OVER (PARTITION BY publication_number) AS first_line FROM keyed_numbers),
m AS (SELECT *, publication_number IS NULL OR trim(publication_number, PY_WS) = '' AS missing FROM k)
SELECT line_no, 'missing' AS problem, publication_number FROM m WHERE missing
UNION ALL
SELECT line_no, 'repeated', publication_number FROM m
WHERE publication_number IS NOT NULL AND line_no > first_line
UNION ALL
SELECT line_no, 'mismatch', publication_number FROM m
WHERE NOT missing AND publication_number IS DISTINCT FROM 'US' || patent_num
""".replace("PY_WS", PY_WS)

_FIRST_LINES = """
WITH firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY line_no) AS rn FROM {table})
  WHERE rn = 1 AND {key} IS NOT NULL AND {key} NOT IN """ + NA_TOKENS_SQL + """ AND {key} <> '')
"""

CLEAN_SEEDS_US_BASIC_SQL = _FIRST_LINES.format(key="patent_num", table="us_numbers") + """
SELECT row_number() OVER (ORDER BY line_no) - 1 AS pos, line_no,
       'US' || patent_num AS publication_number, patent_num AS original_number
FROM firsts
"""

CLEAN_SEEDS_US_SQL = _FIRST_LINES.format(key="patent_num", table="us_numbers") + """,
parsed AS (SELECT line_no, """ + NUMBER_SQL.format(c="patent_num") + """ AS n,
                  """ + NUMBER_SQL.format(c="year") + """ AS y FROM firsts)
SELECT row_number() OVER (ORDER BY y DESC NULLS LAST, line_no) - 1 AS pos, line_no,
       'US' || CAST(n AS VARCHAR) AS publication_number, CAST(n AS VARCHAR) AS original_number
FROM parsed WHERE n IS NOT NULL
"""

CLEAN_SEEDS_NL_SQL = _FIRST_LINES.format(key="appln_nr_original", table="nl_numbers") + """,
parsed AS (SELECT line_no, """ + NUMBER_SQL.format(c="appln_nr_original") + """ AS n FROM firsts)
SELECT row_number() OVER (ORDER BY line_no) - 1 AS pos, line_no,
       'NL' || CAST(n AS VARCHAR) AS publication_number, CAST(n AS VARCHAR) AS original_number
FROM parsed WHERE n IS NOT NULL
"""

SLICE_SEEDS_SQL = "SELECT * FROM (" + CLEAN_SEEDS_US_SQL + ") WHERE pos >= 130 AND pos < 140"

SKIP_EXISTING_SEEDS_SQL = (
    "SELECT pos, publication_number FROM (" + CLEAN_SEEDS_US_SQL + ") c "
    "WHERE NOT EXISTS (SELECT 1 FROM patent_datas p WHERE p.publication_number = c.publication_number)"
)

FETCH_WORKLIST_SQL = """
WITH p AS (""" + PENDING_SEEDS_SQL + """),
n AS (SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS pos FROM p)
SELECT line_no, publication_number, pos, CAST(pos % 4 AS INTEGER) AS shard,
       'https://patents.google.com/patent/' || publication_number || '/en?oq=' || publication_number AS url
FROM n
"""

FRONTIER_COUNTS_SQL = """
WITH w AS (""" + FETCH_WORKLIST_SQL + """),
shards AS (SELECT CAST(unnest(range(4)) AS INTEGER) AS shard),
total AS (SELECT count(*) AS all_lines FROM keyed_numbers)
SELECT s.shard, (SELECT count(*) FROM w WHERE w.shard = s.shard) AS pending, all_lines FROM shards s, total
UNION ALL
SELECT NULL, (SELECT count(*) FROM w), all_lines FROM total
"""

ATTACH_PAGES_SQL = """
WITH p AS (""" + PENDING_SEEDS_SQL + """),
c AS (SELECT DISTINCT capture_id, publication_number, attempt FROM captures)
SELECT p.publication_number, p.line_no, c.capture_id, c.attempt
FROM p LEFT JOIN c ON c.publication_number = p.publication_number
"""

CITATION_DATE_SPAN_SQL = """
WITH b AS (
  SELECT publication_number,
    min(CASE WHEN regexp_full_match(publication_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(publication_date AS DATE) END) AS backward_first,
    max(CASE WHEN regexp_full_match(publication_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(publication_date AS DATE) END) AS backward_last
  FROM patent_citations WHERE patent_citation IS NULL OR patent_citation <> '0' GROUP BY 1),
f AS (
  SELECT publication_number,
    min(CASE WHEN regexp_full_match(publication_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(publication_date AS DATE) END) AS forward_first,
    max(CASE WHEN regexp_full_match(publication_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(publication_date AS DATE) END) AS forward_last
  FROM data_cited_by WHERE patent_citation IS NULL OR patent_citation <> '0' GROUP BY 1)
SELECT coalesce(b.publication_number, f.publication_number) AS publication_number,
       backward_first, backward_last, forward_first, forward_last
FROM b FULL OUTER JOIN f ON b.publication_number = f.publication_number
"""
