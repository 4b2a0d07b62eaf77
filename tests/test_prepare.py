"""Column naming: guarded renames, schema-time column choice, dialects."""

import pytest

from flowguard.functions import resolve_column
from flowguard.operators.prepare import normalize_names, rename_present
from flowguard.schema import DISPLAY_NAMES, SNAKE_NAMES


def test_rename_only_when_target_absent(spark):
    both = spark.createDataFrame([(1, 2)], "`Src IP` int, src_ip int")
    assert rename_present(both, {"Src IP": "src_ip"}).columns == ["Src IP", "src_ip"]
    one = spark.createDataFrame([(1,)], "`Src IP` int")
    assert rename_present(one, {"Src IP": "src_ip"}).columns == ["src_ip"]


def test_resolve_column_names_candidates(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(KeyError, match="Timestamp"):
        resolve_column(df, "timestamp", "Timestamp")
    assert df.select(resolve_column(df, "b", "a")).columns == ["a"]


def test_dialects_round_trip(spark):
    display = spark.createDataFrame([tuple(range(82))], ", ".join(f"`{n}` int" for n in DISPLAY_NAMES))
    snake = normalize_names(display, "snake")
    assert snake.columns == list(SNAKE_NAMES)
    assert normalize_names(snake, "display").columns == list(DISPLAY_NAMES)


def test_cwe_spelling_is_an_alias(spark):
    df = spark.createDataFrame([(3,)], "cwe_flag_count int")
    assert normalize_names(df).columns == ["cwr_flag_count"]
