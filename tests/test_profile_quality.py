import duckdb
import pytest

from ledgerline.operators import profile as P
from ledgerline.operators import quality as Q
from ledgerline.sources.tables import SOURCE_TABLES
from tests.helpers import assert_same, duck


def _column_sql(base):
    """Per-column null and distinct counts, written out column by column."""
    con = duckdb.connect()
    parts = []
    for t in SOURCE_TABLES:
        cols = [r[0] for r in con.execute(f"DESCRIBE SELECT * FROM '{base}/{t}.parquet'").fetchall()]
        for c in cols:
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
                f"COUNT(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
                f"COUNT(*) FILTER (WHERE \"{c}\" IS NOT NULL) AS non_null_count, "
                f"CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE ROUND(100.0 * COUNT(*) FILTER (WHERE \"{c}\" IS NULL)"
                f" / COUNT(*), 5) END AS null_pct, "
                f"COUNT(DISTINCT \"{c}\") + MAX(CASE WHEN \"{c}\" IS NULL THEN 1 ELSE 0 END) AS distinct_count "
                f"FROM {t}")
    return " UNION ALL ".join(parts)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_nulls_and_distinct(spark, request, which):
    base = request.getfixturevalue(which)
    exp = duck(_column_sql(base), base)
    assert_same(P.profile_nulls_job(spark, base), exp)
    assert_same(P.profile_distinct_job(spark, base), exp)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rows_and_duplicates(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(P.profile_row_counts_job(spark, base), duck(P.PROFILE_ROW_COUNTS_SQL, base))
    assert_same(P.profile_duplicates_job(spark, base), duck(P.PROFILE_DUPLICATES_SQL, base))


def test_approx_distinct_within_bounds(spark, sf001):
    exact = {(r["table_name"], r["column_name"]): r["distinct_count"]
             for r in P.profile_distinct_job(spark, sf001).collect()}
    nulls = {(r["table_name"], r["column_name"]): r["null_count"]
             for r in P.profile_nulls_job(spark, sf001).collect()}
    for r in P.approx_distinct_profile_job(spark, sf001).collect():
        key = (r["table_name"], r["column_name"])
        true = exact[key] - (1 if nulls[key] > 0 else 0)
        if true <= 1000:
            assert r["approx_distinct"] == true, key
        else:
            assert abs(r["approx_distinct"] - true) <= 0.05 * true, key


def test_high_null_columns(spark, sf001):
    rows = P.high_null_columns_job(spark, sf001).collect()
    assert rows and all(r["null_pct"] > 20 for r in rows)
    assert ("shop_orders", "website_session_id") in {(r["table_name"], r["column_name"]) for r in rows}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quality_rules(spark, request, which):
    base = request.getfixturevalue(which)
    got = Q.quality_findings_job(spark, base).drop("severity")
    assert_same(got, duck(Q.QUALITY_FINDINGS_SQL, base))
    assert_same(Q.referential_gaps_job(spark, base), duck(Q.REFERENTIAL_GAPS_SQL, base))


def test_gate_prefers_clean_data(spark, sf001):
    from ledgerline.sources.tables import Sources

    dirty = Q.quality_gate_job(spark, sf001).collect()[0]
    assert 0 <= dirty["score"] <= 100 and dirty["passes"] == (dirty["score"] >= 60)

    class Clean(Sources):
        def __getitem__(self, name):
            return super().__getitem__(name).distinct()

    clean = Q.quality_score(Clean(spark, sf001)).collect()[0]
    assert clean["score"] >= dirty["score"]


def test_quarantine_is_written_without_sorting_its_rows(spark, sf0001, tmp_path, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from ledgerline.plans.quarantine import quarantine
    from ledgerline.sources.tables import Sources

    # A write by partitions sorts all rows of a task.
    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    for table, rows in quarantine(Sources(spark, sf0001), str(tmp_path)).items():
        assert {p.name for p in (tmp_path / table).iterdir()} == {"clean=true", "clean=false"}
        assert rows.where("clean = (size(reasons) > 0)").isEmpty()


def test_distinct_values_of_every_type(spark):
    df = spark.sql("""SELECT * FROM VALUES
        (1, 5L, DATE'2022-01-01', TIMESTAMP_NTZ'2022-01-01 00:00:00.000001', 0.5D, 'SP', true),
        (2, 5L, DATE'2022-01-02', TIMESTAMP_NTZ'2022-01-01 00:00:00.000002', 0.5D, 'SP ', true),
        (2, NULL, NULL, TIMESTAMP_NTZ'2022-01-01 00:00:00.000002', NULL, 'sp', NULL) AS t(i, l, d, ts, x, s, b)""")
    for count_null, want in [(True, [2, 2, 3, 2, 2, 3, 2]), (False, [2, 1, 2, 2, 1, 3, 1])]:
        got = {r["column_name"]: r["distinct_count"] for r in P.distinct_profile({"t": df}, count_null).collect()}
        assert got == dict(zip(df.columns, want))


def test_numbers_and_times_are_not_compared_as_text(spark):
    df = spark.range(3).selectExpr("id", "timestamp_ntz'2022-01-01 00:00:00' AS at", "date'2022-01-01' AS day")
    plan = P.distinct_profile({"t": df})._jdf.queryExecution().optimizedPlan().toString()
    assert "as string" not in plan
