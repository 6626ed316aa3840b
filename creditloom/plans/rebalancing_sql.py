"""DuckDB SQL for the nearest neighbours among the merged loans that defaulted."""

from creditloom.plans.ingestion_sql import MERGED_LOANS
from creditloom.plans.scoring_sql import screen_vectors_sql

_DEFAULTED_LOAN_VECTORS = screen_vectors_sql(
    f"(FROM ({MERGED_LOANS}) WHERE is_default = 1)", "loan_id"
)

NEAREST_MERGED_DEFAULTS = f"""
    WITH defaults AS MATERIALIZED {_DEFAULTED_LOAN_VECTORS},
    pairs AS (
        SELECT a.loan_id, b.loan_id AS neighbour_id, list_distance(a.x, b.x) AS distance
        FROM defaults a JOIN defaults b ON a.loan_id != b.loan_id)
    SELECT loan_id,
        (row_number() OVER (PARTITION BY loan_id ORDER BY distance, neighbour_id))::INT
            AS neighbour_rank,
        neighbour_id, distance
    FROM pairs QUALIFY neighbour_rank <= 5"""
