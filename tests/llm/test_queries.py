import duckdb
import pytest

from starsift.llm import queries, queries_sql
from tests.support import get_data_folder, collect_sorted_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passages_removed, queries_sql.REPEATED_PASSAGES_REMOVED),
        (queries.frequent_lines_removed, queries_sql.FREQUENT_LINES_REMOVED),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
        (queries.benchmark_like_sample, queries_sql.BENCHMARK_LIKE_SAMPLE),
    ],
    ids=[
        "repeated passages",
        "frequent lines",
        "nearest embeddings",
        "benchmark-like sample",
    ],
)
def test_query_matches_duckdb_reference(spark, query, sql):
    folder = get_data_folder("sf0.01")
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = connection.sql(sql)
        result_df = query(spark, folder)
        assert result_df.columns == expected.columns
        assert collect_sorted_rows(result_df) == sorted(expected.fetchall())
