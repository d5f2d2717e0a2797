import datetime as dt
import tempfile

from fixtures import landed
from pricelake.operators import quality as Q
from pricelake.schemas import DIM_COMMODITY, DIM_TIME, FACT

# Made-up raw text with separators, quotes, padding, tokens and a long value.
ODD_ROWS = [
    (1, "Gold, spot", '2,5"00', "2024-01-01T10:00:00+00:00", "feed"),
    (2, '  "quoted"  ', "NA", "2024-01-01T10:00:00+00:00", "\tfeed\t"),
    (3, "", "n/a", None, "null"),
    (4, "x" * 600, "1.0", "2024-01-01T10:00:00+00:00", "NaN"),
    (5, "line\nbreak", "-nan", "#N/A N/A", " "),
]


def test_constraint_audit_finds_seeded_defects(spark):
    dim_c = spark.createDataFrame([(1, "Gold"), (2, "Gold"), (3, "Zinc")], DIM_COMMODITY)
    t = dt.datetime(2024, 1, 1)
    dim_t = spark.createDataFrame([(1, t, 2024, 1, 1, 0, 0), (2, t, 2024, 1, 1, 0, 0)], DIM_TIME)
    from decimal import Decimal

    fact = spark.createDataFrame(
        [(1, 1, 1, Decimal("1")), (2, 1, 1, Decimal("2")), (3, 9, 1, Decimal("0")), (4, 3, 7, Decimal("-1"))], FACT
    )
    got = {r.check_name: r.violations for r in Q.gold_constraint_audit(dim_c, dim_t, fact).collect()}
    assert got == {
        "dim_commodity_name_repeated": 2,
        "dim_time_timestamp_repeated": 2,
        "fact_pair_repeated": 2,
        "fact_missing_commodity": 1,
        "fact_missing_time": 1,
        "fact_price_not_positive": 2,
    }
    assert Q.fact_orphans(dim_c, dim_t, fact).first().issues == 2


def test_bronze_dedupe_sorts_only_dealt_out_rows(spark, capsys):
    Q.bronze_dedupe(landed(spark, ODD_ROWS)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
