"""DuckDB reference queries for the encoding jobs."""

from creditloom.plans.conversion_sql import DERIVED_FEATURES
from creditloom.plans.loans_sql import ALL_LOANS, TRAINING_LOANS, cells, format_each

ONE_HOT_FIELDS = "work_type employer_type industry censor_status use marriage issue_dayofweek".split()
DICTIONARY_FIELDS = ["post_code", "region", "title"]
_BINNED_COLUMNS = ["class", "issue_year", "house_exist", "earlies_credit_mon"]


def category_scores_sql(relation: str) -> str:
    """Build a query for each category's loans, defaults, share and score in a labelled relation."""
    return f"""SELECT column_name, v AS category, count(*) AS loans,
            count(*) FILTER (is_default = 1) AS defaults,
            count(*) / (SELECT count(*) FROM {relation}) AS share,
            IF(defaults > 0, defaults / loans + 0.5, 0) AS score
        FROM {cells(relation, DICTIONARY_FIELDS, "BIGINT")} WHERE v IS NOT NULL GROUP BY column_name, v"""


_DERIVED_TRAINING = f"(FROM ({DERIVED_FEATURES}) WHERE source != 'test_public')"
VOCABULARY = f"""SELECT column_name, v AS code,
        (row_number() OVER (PARTITION BY column_name ORDER BY v) - 1)::INT AS slot,
        column_name || '_' || v AS feature, count(*) AS loans
    FROM {cells(_DERIVED_TRAINING, ONE_HOT_FIELDS, "INT")} WHERE v IS NOT NULL GROUP BY column_name, v"""

_INDICATORS = """IF('{0}' IN ('work_type', 'marriage') AND source != 'train_internet', NULL,
    list_transform((SELECT coalesce(list(code ORDER BY code), []) FROM vocabulary
                    WHERE column_name = '{0}'),
                   lambda code: (code IS NOT DISTINCT FROM "{0}")::INT)) AS "{0}" """
ONE_HOT_LISTS = f"""WITH vocabulary AS MATERIALIZED ({VOCABULARY})
    SELECT source, loan_id, {format_each(_INDICATORS, ONE_HOT_FIELDS)} FROM ({DERIVED_FEATURES})"""

DICTIONARIES = f"""SELECT *,
        row_number() OVER (PARTITION BY column_name ORDER BY loans DESC, category) AS share_rank
    FROM ({category_scores_sql("train_public")})"""

SCORED_GROUPS = f"""
    WITH RECURSIVE summed AS (
        SELECT *, sum(loans) OVER (PARTITION BY column_name ORDER BY share_rank) AS reached
        FROM ({DICTIONARIES})),
    starts(column_name, group_no, held) AS (
        SELECT DISTINCT column_name, 1, 0::HUGEINT FROM summed
        UNION ALL
        SELECT column_name, group_no + 1, min(reached) FROM starts JOIN summed USING (column_name)
        WHERE 8 * (reached - held) >= (SELECT count(*) FROM train_public) GROUP BY ALL)
    SELECT column_name, category, loans, max(group_no) FILTER (held < reached) AS group_no,
        max(group_no) AS group_count, score
    FROM summed JOIN starts USING (column_name) GROUP BY ALL"""

CATEGORY_GROUPS = f"SELECT * EXCLUDE (score) FROM ({SCORED_GROUPS})"

_GROUP_SCORE_LIST = """list_transform(
    generate_series(1, (SELECT coalesce(max(group_count), 1) FROM scored_groups
                        WHERE column_name = '{0}')),
    lambda g: IF(g = of_{0}.group_no, of_{0}.score, 0))"""
_GROUP_JOINS = format_each(
    "LEFT JOIN scored_groups of_{0} ON of_{0}.column_name = '{0}' AND of_{0}.category = loan.{0}",
    DICTIONARY_FIELDS,
    " ",
)

GROUP_SCORES = f"""WITH scored_groups AS MATERIALIZED ({SCORED_GROUPS})
    SELECT source, loan_id, {format_each(_GROUP_SCORE_LIST + " AS {0}", DICTIONARY_FIELDS)}
    FROM {ALL_LOANS} loan {_GROUP_JOINS}"""

_RANK_CODE = """coalesce((SELECT any_value(code) FROM codes
    WHERE column_name = '{0}' AND category = {0}), -1)::INT AS {0}"""
RANK_CODES = f"""
    WITH codes AS MATERIALIZED (
        SELECT *, IF(frequent, share_rank - 1,
                     sum(frequent::INT) OVER (PARTITION BY column_name)) AS code
        FROM (SELECT *, 20 * loans > (SELECT count(*) FROM train_public) AS frequent
              FROM ({DICTIONARIES})))
    SELECT source, loan_id, {format_each(_RANK_CODE, DICTIONARY_FIELDS)} FROM {ALL_LOANS}"""

REFRESHED_DICTIONARIES = f"""
    SELECT merged.*, saved.score AS old_score,
        CASE WHEN saved.loans IS NULL THEN 'inserted'
             WHEN batch.loans IS NULL THEN 'kept' ELSE 'updated' END AS outcome
    FROM ({category_scores_sql(TRAINING_LOANS)}) merged
    LEFT JOIN ({category_scores_sql("train_public")}) saved USING (column_name, category)
    LEFT JOIN ({category_scores_sql("train_internet")}) batch USING (column_name, category)"""

_DERIVED_PUBLIC = f"(FROM ({DERIVED_FEATURES}) WHERE source = 'train_public')"
BIN_EDGES = f"""
    WITH sorted AS (
        SELECT column_name, list(v ORDER BY v) AS xs,
            [5, 8, 4, 7][list_position({_BINNED_COLUMNS}, column_name)] AS q
        FROM {cells(_DERIVED_PUBLIC, _BINNED_COLUMNS)} WHERE v IS NOT NULL GROUP BY column_name),
    places AS (SELECT *, (len(xs) - 1) * unnest(generate_series(0, q)) AS p FROM sorted),
    edges AS (
        SELECT DISTINCT column_name, xs[p // q + 1]
            + IF(p % q = 0, 0, (xs[p // q + 2] - xs[p // q + 1]) * (p % q) / q) AS edge
        FROM places)
    SELECT column_name,
        (row_number() OVER (PARTITION BY column_name ORDER BY edge) - 1)::INT AS edge_no, edge
    FROM edges"""

_BIN = """(SELECT min(edge_no) FROM bins WHERE column_name = '{0}' AND {0} <= top
    AND ({0} > edge OR {0} = edge AND edge_no = 0 AND source = 'train_public')) AS {0}_bin"""
ASSIGNED_BINS = f"""
    WITH bins AS MATERIALIZED (
        SELECT *, lead(edge) OVER (PARTITION BY column_name ORDER BY edge) AS top
        FROM ({BIN_EDGES}))
    SELECT source, loan_id, {format_each(_BIN, _BINNED_COLUMNS)} FROM ({DERIVED_FEATURES})"""

_BIN_INDICATORS = """list_transform(
    (SELECT coalesce(list(DISTINCT {0}_bin ORDER BY {0}_bin), []) FROM binned
     WHERE source != 'test_public' AND {0}_bin IS NOT NULL),
    lambda bin: (bin IS NOT DISTINCT FROM {0}_bin)::INT) AS {0}_bin"""
ONE_HOT_BINS = f"""WITH binned AS MATERIALIZED ({ASSIGNED_BINS})
    SELECT source, loan_id, class_bin, {format_each(_BIN_INDICATORS, _BINNED_COLUMNS[1:])} FROM binned"""

SPARSE_POSITIONS = f"""
    WITH vocabulary AS (
        SELECT *, row_number() OVER (ORDER BY column_name, v) - 1 AS place FROM (
            SELECT DISTINCT column_name, v FROM {cells(TRAINING_LOANS, DICTIONARY_FIELDS, "BIGINT")}
            WHERE v IS NOT NULL)),
    {format_each("{0}s AS (FROM vocabulary WHERE column_name = '{0}')", DICTIONARY_FIELDS)}
    SELECT source, loan_id, (SELECT count(*) FROM vocabulary) AS width,
        list_filter([{format_each("{0}s.place", DICTIONARY_FIELDS)}], lambda p: p >= 0) AS positions,
        {format_each("coalesce({0}s.v, (SELECT min(v) FROM {0}s)) AS {0}", DICTIONARY_FIELDS)}
    FROM {ALL_LOANS} loan {format_each("LEFT JOIN {0}s ON {0}s.v = loan.{0}", DICTIONARY_FIELDS, " ")}"""
