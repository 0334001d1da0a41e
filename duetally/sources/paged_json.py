"""Flatten the stored answers of a paged web API.

The input has a row per call: response_id, pull_id, page_no, page_size, http_status and body.
"""

from collections.abc import Sequence
from functools import reduce
from operator import getitem
from urllib.parse import quote

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    md5,
    min_by,
    posexplode,
    regexp_replace,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from duetally.errors import MissingInputError, require_list
from duetally.filesystem import FileSystem
from duetally.functions.logic import first_matching_label
from duetally.functions.money import MONEY_TYPE, parse_amount
from duetally.operators.dedupe import first_per_key
from duetally.operators.joins import lookup
from duetally.session import borrowed_settings, materialised
from duetally.sources import stored_pages

cloudpickle.register_pickle_by_value(stored_pages)

ITEM_TYPE = "map<string, string>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark parses decimals as doubles, losing precision and trailing zeros. Numbers are therefore
# quoted first and prefixed with a sentinel, a Unicode noncharacter reserved for internal use.
_NUMBER_SENTINEL = chr(0xFDD0)
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([0-9-][0-9.eE+-]*+)'


def read_stored_pages(
    spark: SparkSession, folder: str, pull_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read responses from a folder in the stored_pages layout, optionally filtered by pull_ids.

    The result is materialised so that each small file is opened only once. This also matters
    because Spark 4.1 reuses filters pushed to a Python source in later scans of the same DataFrame.
    """
    filesystem = FileSystem(spark, folder)
    if not filesystem.exists(folder):
        raise MissingInputError(f"there is no folder {folder} of stored answers")
    spark.dataSource.register(stored_pages.StoredPages)
    with borrowed_settings(spark, {"spark.sql.python.filterPushdown.enabled": "true"}):
        responses = spark.read.load(
            quote(filesystem.qualified(folder), safe="/:@"),
            stored_pages.StoredPages.name(),
            from_arrow_schema(stored_pages.COLUMNS, prefer_timestamp_ntz=True),
            tasks=spark.sparkContext.defaultParallelism,
        )
        if pull_ids is not None:
            responses = responses.where(
                col("pull_id").isin(list(require_list("pulls", pull_ids)))
            )
        return materialised(responses)


def _value_at(json_col: Column, path: Sequence[str], data_type: str) -> Column:
    """Extract the JSON value at a path of field names, or null if it does not match data_type.

    Uses from_json rather than a variant because Spark decodes variant strings with the JVM's
    default charset, which corrupts them on executors without a UTF-8 locale.
    """
    schema = (
        "".join(f"struct<`{name}`: " for name in path) + data_type + ">" * len(path)
    )
    parsed = from_json(json_col, schema, _STRICT_JSON_OPTIONS)
    return reduce(getitem, path, parsed)


def _is_json(body: Column) -> Column:
    """Check whether the body is exactly one JSON value.

    Spark's parser ignores anything after the first value. So the body is wrapped in an array with
    its own hash, which it cannot forge, and the hash must be parsed as the second element.
    """
    digest = md5(body)
    json_array = concat(lit("["), body, lit(',"'), digest, lit('"]'))
    return (
        get(from_json(json_array, "array<string>", _STRICT_JSON_OPTIONS), 1) == digest
    )


def parse_successful_pages(
    responses: DataFrame, item_path: str = "data.items"
) -> DataFrame:
    """Parse each page's first successful response into `items`, which is null for invalid JSON.

    At the dotted item_path, an array yields its elements, an object one item, anything else none.
    """
    successful_responses = responses.where("http_status = 200 AND page_no >= 1")
    pages = first_per_key(
        successful_responses.select(
            "pull_id", "page_no", "response_id", "page_size", "body"
        ),
        ["pull_id", "page_no"],
        ["response_id"],
    )
    quoted_body = regexp_replace(
        "body", _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_SENTINEL}$2"'
    )
    wrapped_body = when(
        _is_json(col("body")), concat(lit('{"body":'), quoted_body, lit("}"))
    )
    pages = pages.withColumn("envelope", wrapped_body)
    envelope = col("envelope")
    path = ["body", *filter(None, item_path.split("."))]
    single_item = to_json(_value_at(envelope, path, ITEM_TYPE))
    items = coalesce(
        _value_at(envelope, path, "array<string>"), array_compact(array(single_item))
    )
    items_or_null = when(envelope.isNotNull(), items)
    return pages.select("pull_id", "page_no", "page_size", items_or_null.alias("items"))


def pull_outcomes(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per pull with the last_page, where it ended or failed, and any `failure`.

    A pull fails with 'missing_page' or 'invalid_json' if either occurs before a partial page. The
    first missing page must be page 1 or follow a received page, so only those are checked.
    """
    received_pages = pages.selectExpr(
        "pull_id",
        "page_no",
        "true AS answered",
        "array_size(items) >= page_size AS is_full",
    )
    expected_pages = pages.selectExpr("pull_id", "page_no + 1L AS page_no").union(
        responses.selectExpr("pull_id", "1L")
    )
    terminal_pages = (
        received_pages.unionByName(expected_pages, allowMissingColumns=True)
        .groupBy("pull_id", "page_no")
        .agg(F.max("answered").alias("answered"), F.max("is_full").alias("is_full"))
        .where("is_full IS NOT TRUE")
    )
    failure_conditions = {
        "missing_page": isnull("answered"),
        "invalid_json": isnull("is_full"),
    }
    return terminal_pages.groupBy("pull_id").agg(
        F.min("page_no").cast("int").alias("last_page"),
        min_by(first_matching_label(failure_conditions), "page_no").alias("failure"),
    )


def filter_pages_of_successful_pulls(
    pages: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Keep the pages of successful pulls, up to and including last_page."""
    successful_pulls = outcomes.where("failure IS NULL").select("pull_id", "last_page")
    return lookup(pages, successful_pulls, "pull_id", "inner").where(
        "page_no <= last_page"
    )


def explode_items(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Explode successful pulls into one row per item: pull_id, page_no, item_no and item."""
    valid_pages = filter_pages_of_successful_pulls(pages, outcomes)
    items = valid_pages.select(
        "pull_id", "page_no", posexplode("items").alias("item_no", "item")
    )
    return items.withColumns(
        {"item_no": col("item_no") + 1, "item": from_json("item", ITEM_TYPE)}
    )


def text_field(name: str) -> Column:
    """Extract an item field as a string, keeping numbers verbatim; null if missing or null."""
    sentinel_pattern = f'\\A{_NUMBER_SENTINEL}|"{_NUMBER_SENTINEL}([^"]*+)"'
    return regexp_replace(try_element_at("item", lit(name)), sentinel_pattern, "$1")


def amount_field(name: str) -> Column:
    """Parse an item field as an amount, whether the API sent a number or a formatted string."""
    text = text_field(name)
    is_number = try_element_at("item", lit(name)).startswith(_NUMBER_SENTINEL)
    return when(is_number, text.try_cast(MONEY_TYPE)).otherwise(parse_amount(text))
