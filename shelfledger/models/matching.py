"""Fuzzy matching of listings for the same item with differently worded names and descriptions.

Names are compared as IDF-weighted token sets, with model codes and quantities normalized: ``K-200`` becomes ``k200``
and ``500 ml`` becomes ``500ml``. Each candidate pair is then checked against these rules:

* It is rejected if the brands differ, if each name has a code or quantity that the other lacks, or if description
  similarity is very low and the listings do not share a brand or code within the same category.
* Otherwise, highly similar names match, and moderately similar names match if the descriptions are highly similar.

Products with identical tokens, brand and category are deduplicated first, so duplicate listings add no comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_sort,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    flatten,
    isnull,
    lit,
    log1p,
    max_by,
    nullif,
    pmod,
    regexp_replace,
    size,
    transform,
    when,
    xxhash64,
)

from shelfledger.functions.numbers import valid_price_or_null
from shelfledger.functions.text import normalize_for_matching, strip_tags, words
from shelfledger.operators.graphs import symmetrise_edges, connected_components
from shelfledger.operators.joins import lookup, with_group_aggregates
from shelfledger.operators.keyed import first_per_key
from shelfledger.operators.overlap import compute_jaccard_similarity, similar_sets
from shelfledger.reports.prices import with_cheapest_offer
from shelfledger.schemas import PRODUCTS
from shelfledger.sources.dataset import Dataset
from shelfledger.storage.scratch import leaving_no_steps, materialize

HIGH_NAME_SIMILARITY = 0.7
MODERATE_NAME_SIMILARITY = 0.35
HIGH_DESCRIPTION_SIMILARITY = 0.6
LOW_DESCRIPTION_SIMILARITY = 0.1

# Number of 64-bit integers in a description's sketch.
_SKETCH_LENGTH = 8

# Units that are merged with the preceding number into one token.
_UNITS_PATTERN = "mm|cm|m|km|inch|ml|cl|l|mg|g|kg|oz|lb|kb|mb|gb|tb|v|w|kw|mah|hz|pcs"
# Separators to strip: between a number and its unit, letters and a number, or a standalone letter and a number.
_INTRA_TOKEN_SEPARATORS = (
    rf"(?<=\d)[ -](?=(?:{_UNITS_PATTERN})(?![\p{{L}}\d]))",
    r"(?<=\p{L})-(?=\d)",
    r"(?<=(?<![\p{L}\d]|\d )\p{L}) (?=\d)",
)
# Marketing terms that carry no information about the item.
_MARKETING_STOP_WORDS = ["authentic", "genuine", "new", "official", "original", "sale"]


@leaving_no_steps
def match_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product that matches another, directly or transitively, with the cheapest listing in its cluster.

    ``match_id`` is the cluster's smallest product id, and ``similarity`` is the name similarity of the best match.
    """
    data = Dataset(spark, data_dir)
    products = data.table(PRODUCTS)
    brand = nullif(array_join(words(col("brand_name")), ""), lit("")).alias("brand")
    tokenized = data.table_to_parse(PRODUCTS).select(
        "product_id", tokenize_name(col("name")), brand, "category_id"
    )
    duplicate_aggs = F.min("product_id").alias("owner"), count("*").alias("copies")
    tokenized = materialize(tokenized).filter("size(words) > 0")
    listings = materialize(
        with_group_aggregates(
            tokenized, ["words", "brand", "category_id"], *duplicate_aggs
        )
    )

    edges = materialize(_links(listings, products).toDF("a", "b", "similarity"))
    max_similarity = (
        symmetrise_edges(edges, "similarity")
        .groupBy("node")
        .agg(F.max("similarity").alias("similarity"))
    )
    clusters = (
        connected_components(edges)
        .join(max_similarity, "node")
        .withColumnRenamed("node", "owner")
    )
    matched = (
        lookup(listings, clusters, "owner")
        .filter("copies > 1 OR component IS NOT NULL")
        .join(products, "product_id")
        .select(
            "product_id",
            coalesce("component", "owner").alias("match_id"),
            when(col("copies") > 1, 1.0)
            .otherwise(col("similarity"))
            .alias("similarity"),
            "name",
            valid_price_or_null().alias("price"),
        )
    )
    return with_cheapest_offer(materialize(matched), "match_id")


def tokenize_name(name: Column) -> Column:
    """Split a name into sorted, distinct ``words`` without marketing stop words. Each code or quantity is one token."""
    tokens = words(
        regexp_replace(
            normalize_for_matching(name), "|".join(_INTRA_TOKEN_SEPARATORS), ""
        )
    )
    return array_sort(array_except(tokens, lit(_MARKETING_STOP_WORDS))).alias("words")


def _links(listings: DataFrame, products: DataFrame) -> DataFrame:
    """Return the matching pairs of listings.

    A listing links to only the best of its more specific matches, so it cannot merge distinct clusters.
    """
    canonical_listings = listings.filter("product_id = owner")
    name_tokens = canonical_listings.select("owner", explode("words").alias("element"))
    idf = log1p(canonical_listings.count() / count("*")).alias("weight")
    weighted_tokens = materialize(with_group_aggregates(name_tokens, ["element"], idf))
    attributes = canonical_listings.select(
        "owner", "brand", "category_id", F.filter("words", _is_code).alias("codes")
    )
    description_tokens = materialize(
        listings.join(products, "product_id")
        .select(
            "owner", explode(words(strip_tags(col("description")))).alias("element")
        )
        .distinct()
    )
    blocking_keys = materialize(
        _build_blocking_keys(attributes, weighted_tokens).join(
            _build_parity_sketches(description_tokens), "owner", "left"
        )
    )
    candidate_pairs = materialize(
        similar_sets(
            weighted_tokens,
            MODERATE_NAME_SIMILARITY,
            blocking_keys,
            _passes_sketch_filter() | (col("similarity") >= HIGH_NAME_SIMILARITY),
        )
        .transform(lookup, attributes, "owner")
        .transform(
            lookup,
            attributes.toDF(
                "partner", "other_brand", "other_category_id", "other_codes"
            ),
            "partner",
        )
        .withColumn("says_more", size(array_except("codes", "other_codes")) > 0)
        .withColumn("says_less", size(array_except("other_codes", "codes")) > 0)
        .filter("(brand = other_brand) IS NOT FALSE AND NOT (says_more AND says_less)")
    )

    description_similarity = col("agreement")
    shares_brand_or_code = expr(
        "(brand = other_brand OR arrays_overlap(codes, other_codes)) IS TRUE"
    )
    is_category_compatible = expr("(category_id = other_category_id) IS NOT FALSE")
    is_plausible_match = (
        (shares_brand_or_code & is_category_compatible)
        | description_similarity.isNull()
        | (description_similarity >= LOW_DESCRIPTION_SIMILARITY)
    )
    matches = materialize(
        _with_description_similarity(candidate_pairs, description_tokens).filter(
            (description_similarity >= HIGH_DESCRIPTION_SIMILARITY)
            | ((col("similarity") >= HIGH_NAME_SIMILARITY) & is_plausible_match)
        )
    )
    less_specific_expr = """
        CASE WHEN says_less THEN owner WHEN says_more THEN partner
        WHEN brand <=> other_brand THEN NULL WHEN brand IS NULL THEN owner ELSE partner END AS vaguer
    """
    matches = matches.selectExpr("owner", "partner", "similarity", less_specific_expr)
    sort_order = [desc("similarity"), "owner", "partner"]
    best_matches = first_per_key(
        matches.filter("vaguer IS NOT NULL"), ["vaguer"], sort_order
    )
    return matches.filter("vaguer IS NULL").union(best_matches).drop("vaguer")


def _is_code(word: Column) -> Column:
    return word.rlike(r"\p{N}")


def _build_blocking_keys(
    attributes: DataFrame, weighted_tokens: DataFrame
) -> DataFrame:
    """Build (code, brand) blocking keys that cover every pair of listings with compatible brands and codes.

    In a compatible pair, one listing's codes are a subset of the other's. Each listing therefore probes with its
    rarest code (``sought``) and is indexed under all of its codes (``offered``). A missing code or brand probes with
    a wildcard. A branded listing probes for both its own brand and unbranded listings.
    """
    wildcard, unbranded = lit("*"), lit("-")

    def hash_combinations(codes: Column, brands: Column) -> Column:
        return flatten(
            transform(
                codes,
                lambda code: transform(brands, lambda brand: xxhash64(code, brand)),
            )
        )

    rarest_codes = (
        weighted_tokens.filter(_is_code(col("element")))
        .groupBy("owner")
        .agg(max_by("element", "weight").alias("code"))
    )
    probe_brands = when(isnull("brand"), array(wildcard)).otherwise(
        array("brand", unbranded)
    )
    return attributes.join(rarest_codes, "owner", "left").select(
        "owner",
        hash_combinations(array(coalesce("code", wildcard)), probe_brands).alias(
            "sought"
        ),
        hash_combinations(
            array_append("codes", wildcard),
            array(coalesce("brand", unbranded), wildcard),
        ).alias("offered"),
    )


def _build_parity_sketches(description_tokens: DataFrame) -> DataFrame:
    """Compute each owner's ``word_count`` and a parity ``sketch`` in which each token's hash toggles one bit."""
    bit_index = pmod(xxhash64("element"), lit(64 * _SKETCH_LENGTH)).cast("int")
    xor_exprs = (
        f"bit_xor(if(bit div 64 = {i}, shiftleft(1L, bit % 64), 0L))"
        for i in range(_SKETCH_LENGTH)
    )
    aggs = count("*").alias("word_count"), array(*map(expr, xor_exprs)).alias("sketch")
    return description_tokens.withColumn("bit", bit_index).groupBy("owner").agg(*aggs)


def _passes_sketch_filter() -> Column:
    """Return a prefilter for highly similar descriptions.

    It has no false negatives: the Hamming distance between two sketches never exceeds the number of differing tokens.
    """
    hamming_distance = " + ".join(
        f"bit_count(sketch[{i}] ^ partner_sketch[{i}])" for i in range(_SKETCH_LENGTH)
    )
    max_diff_ratio = (1 - HIGH_DESCRIPTION_SIMILARITY) / (
        1 + HIGH_DESCRIPTION_SIMILARITY
    )
    return expr(hamming_distance) <= ceil(
        max_diff_ratio * (col("word_count") + col("partner_word_count"))
    )


def _with_description_similarity(
    pairs: DataFrame, description_tokens: DataFrame
) -> DataFrame:
    """Add ``agreement``: the Jaccard similarity of each pair's description tokens, or null if either side has none."""
    candidate_ids = pairs.select(
        explode(array("owner", "partner")).alias("owner")
    ).distinct()
    description_tokens = materialize(
        lookup(description_tokens, candidate_ids, "owner", "left_semi")
    )
    token_counts = description_tokens.groupBy("owner").agg(count("*").alias("total"))
    weighted_tokens = lookup(
        description_tokens, token_counts, "owner", "inner"
    ).withColumn("weight", lit(1))
    return (
        pairs.join(
            compute_jaccard_similarity(pairs, weighted_tokens).toDF(
                "owner", "partner", "overlap"
            ),
            ["owner", "partner"],
            "left",
        )
        .transform(lookup, token_counts, "owner")
        .transform(lookup, token_counts.toDF("partner", "other_total"), "partner")
        .withColumn(
            "agreement",
            expr("if(total IS NULL OR other_total IS NULL, NULL, zeroifnull(overlap))"),
        )
    )
