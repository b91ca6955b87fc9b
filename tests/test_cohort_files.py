from __future__ import annotations

from datetime import date
from math import inf

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, StringType, StructType

from cohortscore.schema import FeatureSet
from cohortscore.sources.cohort_files import (
    read_cohort,
    read_csv_with_row_numbers,
    read_typed_csv,
    write_csv,
)
from cohortscore.sources.tables import small_table
from tests.comparison import assert_same_rows

# Synthetic test data.
COHORT_CSV = """user_id,cohort_recharge_date,amount,flag,tier,a.b c,nothing
9007199254740993,2026-01-27,NA,True,1," x, ""y"" ",
2,2026-01-27,1.5,False,02,inf,null
3,2026-01-27,-inf,,3,7,N/A
"""


@pytest.fixture
def cohort_file(tmp_path) -> str:
    (tmp_path / "cohort.csv").write_text(COHORT_CSV)
    return str(tmp_path / "cohort.csv")


def test_schema_inference_ignores_missing_values(spark, cohort_file):
    cohort_df = read_cohort(spark, cohort_file)
    day = date(2026, 1, 27)
    assert FeatureSet.of(cohort_df.schema).categorical == ["a.b c"]
    assert_same_rows(
        cohort_df,
        [
            (9007199254740993, day, None, 1.0, 1.0, ' x, "y" ', None),
            (2, day, 1.5, 0.0, 2.0, "inf", None),
            (3, day, -inf, None, 3.0, "7", None),
        ],
    )


def test_model_feature_types_override_schema_inference(spark, cohort_file):
    categorical_df = read_cohort(
        spark, cohort_file, FeatureSet({"tier": "categorical"})
    )
    assert [row.tier for row in categorical_df.collect()] == ["1", "02", "3"]
    with pytest.raises(
        PySparkException, match="not a valid double in the column a.b c"
    ):
        read_cohort(spark, cohort_file, FeatureSet({"a.b c": "numeric"})).collect()


def test_nonstandard_ids_and_dates_are_read_as_strings(spark, tmp_path):
    (tmp_path / "cohort.csv").write_text(
        "user_id,cohort_recharge_date\nu-1,27/01/2026\n"
    )
    assert_same_rows(read_cohort(spark, str(tmp_path)), [("u-1", "27/01/2026")])


def test_multiline_option_allows_newlines_in_quoted_values(spark, tmp_path):
    (tmp_path / "cohort.csv").write_text(
        'user_id,note,amount\n1,"call\n2,back",5\n3,,6\n'
    )
    assert_same_rows(
        read_cohort(spark, str(tmp_path), multiline=True),
        [(1, "call\n2,back", 5.0), (3, None, 6.0)],
    )


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("line", ['"2,b,y', '2,"b,y', '2,b,"y'])
def test_unclosed_quote_raises_with_file_name(spark, tmp_path, line, multiline):
    (tmp_path / "cohort.csv").write_text(f"user_id,tier,note\n1,a,x\n{line}\n3,c,z\n")
    with pytest.raises(
        (PySparkException, ValueError),
        match=f"broken quoting in .*cohort.csv: {'' if multiline else line}",
    ):
        read_cohort(spark, str(tmp_path), multiline=multiline)


def test_quote_in_unquoted_field_is_literal_and_file_stays_splittable(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "900")
    (tmp_path / "cohort.csv").write_text(
        '\ufeff"user_id",device\r\n' + '7,5" phone\r\n' * 301
    )
    cohort_df = read_cohort(session, str(tmp_path))
    assert_same_rows(cohort_df.select("user_id", "device"), [(7, '5" phone')] * 301)
    assert cohort_df.select(F.spark_partition_id()).distinct().count() > 3


@pytest.mark.parametrize(
    "other, complaint",
    [("b,a\n1,2\n", "CSV header"), ("a,b\n1,2,3\n", "wrong number of fields")],
)
def test_header_or_field_count_mismatch_raises(spark, tmp_path, other, complaint):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text(other)
    with pytest.raises(Exception, match=complaint):
        read_cohort(spark, str(tmp_path))


def test_columns_with_spreadsheet_literals_are_inferred_as_numeric(spark, tmp_path):
    (tmp_path / "cohort.csv").write_text(
        "amount,flag\n#N/A,TRUE\n 1.5,false\nNone,<NA>\n"
    )
    assert_same_rows(
        read_cohort(spark, str(tmp_path)), [(None, 1.0), (1.5, 0.0), (None, None)]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_written_booleans_are_read_as_numeric_and_invalid_values_raise(
    spark, tmp_path, ansi
):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    write_csv(
        small_table(session, [(True, "x"), (False, "y")], "flag boolean, word string"),
        str(tmp_path),
    )
    for features in (None, FeatureSet({"flag": "numeric"})):
        assert_same_rows(
            read_cohort(session, str(tmp_path), features), [(1.0, "x"), (0.0, "y")]
        )
    with pytest.raises(PySparkException, match="not a valid double"):
        read_cohort(session, str(tmp_path), FeatureSet({"word": "numeric"})).collect()


@pytest.mark.parametrize("multiline", [False, True])
def test_csv_round_trip_preserves_strings(spark, tmp_path, multiline):
    texts = ["", None, "NA", "null", " ", '"', 'a,"b"\\', *["two\nlines"] * multiline]
    df = small_table(
        spark,
        [(text, n, n > 2, text) for n, text in enumerate(texts)],
        "a string, n int, b boolean, z string",
    )
    write_csv(df, str(tmp_path))
    assert_same_rows(
        read_typed_csv(spark, str(tmp_path), df.schema, multiline), df.collect()
    )


def test_reads_parquet_directories_and_catalog_tables(spark, tmp_path):
    df = spark.range(3).withColumn("part", F.lit(1))
    df.write.partitionBy("part").parquet(f"{tmp_path}/cohort")
    df.createOrReplaceTempView("a_cohort")
    assert_same_rows(read_cohort(spark, f"{tmp_path}/cohort"), df.collect())
    assert_same_rows(read_cohort(spark, "table:a_cohort"), df.collect())


def test_row_numbers_are_sequential_across_files_and_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "900")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    write_csv(session.range(1, 2001, numPartitions=4), f"{tmp_path}/rows")
    assert_same_rows(
        read_csv_with_row_numbers(session, f"{tmp_path}/rows", "id long"),
        [(n, n) for n in range(1, 2001)],
    )


def test_write_csv_only_overwrites_previous_output(spark, cohort_file, tmp_path):
    for path in (cohort_file, str(tmp_path)):
        with pytest.raises(ValueError, match="will not replace"):
            write_csv(spark.range(1), path)
    assert (tmp_path / "cohort.csv").read_text() == COHORT_CSV


def test_feature_kinds_follow_column_types():
    schema = (
        StructType()
        .add("user_id", "long")
        .add("b", "boolean")
        .add("d", "date")
        .add("m", DecimalType(5, 2))
    )
    assert FeatureSet.of(schema).kinds == {
        "b": "numeric",
        "d": "categorical",
        "m": "numeric",
    }
    with pytest.raises(ValueError, match="nested"):
        FeatureSet.of(schema.add("tags", ArrayType(StringType())))
