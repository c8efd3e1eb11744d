"""Properties: cleaning matches a plain-Python statement of the rule on
random text, keeps one row per input, CSV layers that keep empty strings
return any text unchanged, and reports do not depend on how the rows are
partitioned."""

from __future__ import annotations

import collections
import re
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline import jobs
from ledgerline.functions import clean_text
from ledgerline.operators import reports
from ledgerline.schema import MISSING_TOKENS
from ledgerline.sources.csv_layer import read_csv_layer, write_csv_layer

# Letters, the characters cleaning acts on, and several kinds of whitespace
# (tab, line feed, no-break, thin, ideographic, line separator, NEL).
ALPHABET = "abcXYZéôÇ$,'\" \t\n  　 \u0085-.0"
TEXT = st.one_of(st.none(), st.sampled_from(MISSING_TOKENS), st.text(alphabet=ALPHABET, max_size=12))


def clean_in_python(value):
    if value is None or value in MISSING_TOKENS:
        return None
    value = value.replace("$", "").replace(",", "")
    value = re.sub(r"\s+", " ", value)
    value = value.replace("'", "")
    value = value.strip(" ").upper()
    return value or None


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(TEXT, min_size=1, max_size=60))
def test_clean_text_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    got = [r[0] for r in df.select(clean_text("raw")).collect()]
    assert got == [clean_in_python(v) for v in values]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(partitions=st.integers(min_value=1, max_value=13), seed=st.integers(min_value=0, max_value=99))
def test_reports_ignore_partitioning(spark, sf0001, partitions, seed):
    from pyspark.sql import functions as F

    ledger = jobs.read_table(spark, sf0001, "loan_ledger")
    shuffled = ledger.orderBy(F.rand(seed)).repartition(partitions)
    for report in (reports.debt_by_region, reports.top_debtor_per_region, reports.active_loans_by_country):
        assert report(shuffled).collect() == report(ledger).collect()


CSV_TEXT = st.one_of(st.none(), st.just(""), st.text(alphabet=ALPHABET + "\r;|", max_size=12))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(CSV_TEXT, CSV_TEXT, CSV_TEXT), min_size=1, max_size=40))
def test_csv_layer_keeping_empty_strings_returns_text_unchanged(spark, rows):
    path = tempfile.mkdtemp(prefix="csv-layer-") + "/layer"
    df = spark.createDataFrame(rows, "a string, b string, c string").repartition(3)
    write_csv_layer(df, path, max_rows_per_file=7, keep_empty=True)
    back = read_csv_layer(spark, path, ["a", "b", "c"], keep_empty=True).collect()
    assert collections.Counter(tuple(r) for r in back) == collections.Counter(rows)
