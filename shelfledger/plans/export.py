"""Export warehouse rows in the shop's nested JSON document format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json, when

from shelfledger.functions.numbers import is_finite
from shelfledger.functions.strict_json import parse_json_object
from shelfledger.schemas import PRODUCT_FEED, PRODUCTS
from shelfledger.sources.dataset import Dataset
from shelfledger.sources.documents import flat_fields
from shelfledger.storage.scratch import resolve_output_folder


def products_to_json_lines(products: DataFrame) -> DataFrame:
    """Serialize each product as one JSON line, omitting infinite and NaN prices, which JSON cannot represent."""
    prices = (
        when(is_finite(name), col(name)).alias(name)
        for name in ("price", "list_price", "original_price")
    )
    document = struct(
        col("product_id").alias("id"),
        "name",
        *prices,
        "description",
        struct(
            col("category_id").alias("id"), col("category_name").alias("name")
        ).alias("categories"),
        struct(col("brand_name").alias("name")).alias("brand"),
    )
    return products.select(to_json(document).alias("document"))


def export_product_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the product dimension as JSON lines, and return each line with the values the loader parses from it."""
    folder = resolve_output_folder(spark, output_dir, "export")
    products_to_json_lines(Dataset(spark, data_dir).table(PRODUCTS)).write.text(
        folder.uri, lineSep="\n"
    )
    lines = spark.read.schema("document string").text(folder.uri, lineSep="\n")
    parsed = lines.withColumn(
        "record", parse_json_object(col("document"), PRODUCT_FEED.shape)
    )
    return parsed.withColumns(flat_fields(PRODUCT_FEED, "record")).select(
        *PRODUCTS.columns, "document"
    )
