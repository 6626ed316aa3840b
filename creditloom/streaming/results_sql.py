"""DuckDB reference queries for the streaming jobs' results once all input has been processed."""

from creditloom.plans.conversion_sql import ISSUE_DATE_EXPR
from creditloom.plans.encoding_sql import category_scores_sql
from creditloom.plans.evaluation_sql import EPOCH_METRICS
from creditloom.plans.ingestion_sql import VALIDATED_LINES
from creditloom.plans.loans_sql import INTERNET_LOANS, cells, format_each
from creditloom.plans.scoring_sql import SCORED_TEST_LOANS, SCREENED_LOANS
from creditloom.sources.schemas import INTERNET, get_measure_columns

LINES_PER_FILE = f"""
    SELECT file_name, source, count(status) AS data_lines,
        count(*) FILTER (status = 'ok') AS ok_lines,
        {format_each("count(*) FILTER (status = '{0}') AS {0}_errors", ["shape", "type", "date"])}
    FROM (SELECT DISTINCT file_name, source FROM loan_csv_lines)
    LEFT JOIN ({VALIDATED_LINES}) USING (file_name, source) GROUP BY file_name, source"""

SCORES_WITH_MISSING_COUNTS = f"""
    SELECT loan_id AS id, score AS isDefault, (len(given) - list_count(given))::INT AS filled
    FROM {SCORED_TEST_LOANS}"""

ACCEPTED_LOANS = f"""
    SELECT DISTINCT loan_id, is_default, score AS judge, abs(score - is_default) AS diff
    FROM {SCREENED_LOANS} WHERE source = 'train_internet' AND diff < 0.1"""

DISTINCT_LOAN_DICTIONARIES = category_scores_sql(
    "(SELECT DISTINCT * FROM train_internet)"
)

SCALE_STATISTICS = f"""
    SELECT column_name, count(v) AS n, count(*) - count(v) AS missing, min(v) AS min_val,
        max(v) - min(v) AS range_val, avg(v) AS mean_val, stddev_samp(v) AS std_val
    FROM {cells(INTERNET_LOANS, get_measure_columns(INTERNET))} GROUP BY column_name"""

USABLE_EPOCH_METRICS = (
    f"SELECT * EXCLUDE (skipped) FROM ({EPOCH_METRICS}) WHERE loans > 0"
)

MONTHLY_DEFAULT_RATES = f"""
    SELECT IF(issued BETWEEN DATE '2007-01-02' AND DATE '2018-12-31',
              strftime(issued, '%Y-%m'), 'unknown') AS issue_month,
        count(*) AS loans, count(*) FILTER (is_default = 1) AS defaults,
        count(*) - count(is_default) AS unlabelled, defaults / loans AS default_share
    FROM (SELECT DISTINCT *, {ISSUE_DATE_EXPR} AS issued FROM {INTERNET_LOANS}) GROUP BY issue_month"""
