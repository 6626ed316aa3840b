"""DuckDB SQL for the splits that do not use random sampling."""

from creditloom.plans.ingestion_sql import MERGED_LOANS

SUBSETS_BY_LOGGED_IDS = f"""
    WITH listed AS (SELECT DISTINCT loan_id, run_name FROM score_log WHERE run_name = 'dense_small')
    SELECT loan_id,
        CASE WHEN outcome IS NULL THEN 'unmatched' WHEN run_name IS NULL THEN 'train'
            ELSE 'holdout' END AS subset,
        loan.* EXCLUDE (loan_id, outcome, file_name)
    FROM ({MERGED_LOANS}) loan FULL JOIN listed USING (loan_id)"""
