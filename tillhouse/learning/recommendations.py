"""Recommends products to each customer using co-purchase association rules and popularity.

A product's score for a customer is the higher of its popularity score and its best score from a
rule whose antecedent the customer has bought. The result is the exact top k by that score, without
cross joining customers to the catalog or to all rules: popular products and each product's rules
are ranked, and each ranking is scanned only as deep as can affect a customer's result. An initial
top k, built from popular products and a few high-scoring rules, bounds that depth.

All products in an order are each other's companions. Products that were only ever bought together
form a bundle: they have the same buyers, rules and scores, so one product represents them all.
"""

from datetime import date
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse.facts import current_lines, customer_sales
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.joins import broadcast_if_small, lookup_join
from tillhouse.operators.running import with_row_number
from tillhouse.operators.versions import top_per_group
from tillhouse.settings import DEFAULT_RUN_DATE, months_before
from tillhouse.sources.scratch import checkpointed
from tillhouse.sources.shop import Shop

# A rule's strength is the consequent's share of the antecedent's co-purchases. This pseudo-count
# is added to the denominator so that a few baskets can't produce a strong rule.
CO_PURCHASE_PRIOR = 50

POPULARITY_WEIGHT = 0.5
PAGE_SIZE = 32
# Maximum seed products per customer for the initial top k. Affects performance, not results.
INITIAL_RULE_COUNT = 16


def product_recommendations(
    spark: SparkSession,
    source_dir: str,
    cut: date = months_before(DEFAULT_RUN_DATE, 3),
    places: int = 10,
) -> DataFrame:
    """Recommend products that each customer hasn't bought, based on orders before `cut`."""
    shop = Shop(spark, source_dir)
    sales = customer_sales(shop.orders()).filter(F.col("order_day") < cut)
    return recommend(current_lines(sales, shop.items()), places)


def recommend(order_lines: DataFrame, places: int = 10) -> DataFrame:
    """Return each customer's top `places` products, or fewer if not enough are left to recommend."""
    order_products = checkpointed(
        order_lines.select("order_id", "customer_id", "product_id").distinct()
    )
    purchases = checkpointed(
        order_products.groupBy("customer_id", "product_id").count()
    )
    customers = purchases.groupBy("customer_id").agg(
        (F.count("*") + places).alias("depth"), F.sum("count").alias("purchases")
    )
    customers = checkpointed(customers)
    bundles = find_product_bundles(order_products)
    rules = checkpointed(build_association_rules(order_products, bundles))
    members = _get_bundle_members(bundles, places)

    def select_top_k(candidates: DataFrame) -> DataFrame:
        keys = ["customer_id", "product_id"]
        # Union in purchases with a sentinel score, so one shuffle both deduplicates and flags them.
        exclusions = purchases.select(*keys, F.lit(inf)).dropna()
        scored = (
            candidates.union(exclusions)
            .groupBy(keys)
            .agg(F.max("score").alias("score"))
        )
        unpurchased = scored.filter(F.col("score") < inf)
        return top_per_group(
            unpurchased, ["customer_id"], [F.desc("score"), "product_id"], places
        )

    initial_depth = 2 * places
    seeds = checkpointed(
        _get_seed_purchases(purchases, customers, rules, initial_depth)
    )
    popular = _generate_popular_candidates(customers, _rank_by_popularity(purchases))
    initial_top_k = checkpointed(
        select_top_k(
            popular.union(
                _generate_initial_candidates(seeds, rules, members, initial_depth)
            )
        )
    )
    cutoff_entries = initial_top_k.filter(F.col("place") == places).drop("place")
    higher_ranked = _generate_higher_ranked_candidates(
        seeds, cutoff_entries, rules, members, initial_depth
    )
    top_k = select_top_k(initial_top_k.drop("place").union(higher_ranked))
    return top_k.select("customer_id", "place", "product_id", "score")


def find_product_bundles(order_products: DataFrame) -> DataFrame:
    """Map each `product_id` to its `bundle`, the lowest product id in exactly the same orders."""
    order_key = F.to_json(F.struct("order_id", "customer_id"))
    digest = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(salt), order_key)) for salt in range(2))
    )
    products = order_products.groupBy("product_id").agg(digest.alias("orders"))
    bundles = products.groupBy("orders").agg(F.min("product_id").alias("bundle"))
    return checkpointed(lookup_join(products, bundles, ["orders"]).drop("orders"))


def build_association_rules(order_products: DataFrame, bundles: DataFrame) -> DataFrame:
    """Build `product_id` -> `companion` rules with their `strength` and per-product rank (`number`).

    Both ids represent bundles, and a rule applies to every pair of those bundles' products.
    No rules are needed within a bundle, since a buyer of one of its products has bought them all.
    """
    baskets = order_products.select("order_id", "product_id").distinct()
    sizes = baskets.groupBy("order_id").agg((F.count("*") - 1).alias("others"))
    representatives = bundles.filter("product_id = bundle").select("product_id")
    baskets = checkpointed(
        lookup_join(
            lookup_join(baskets, representatives, ["product_id"]), sizes, ["order_id"]
        )
    )
    items = baskets.select("order_id", "product_id").toDF("basket", "item")
    pairs = frequent_itemsets(items, min_baskets=1, max_size=2)
    directed_pairs = pairs.select(
        F.explode(F.array("items", F.reverse("items"))).alias("ends"), "baskets"
    )
    pair_counts = directed_pairs.select(F.col("ends")[0], F.col("ends")[1], "baskets")
    pair_counts = checkpointed(pair_counts.toDF("product_id", "companion", "count"))
    totals = baskets.groupBy("product_id").agg(F.sum("others").alias("companions"))
    strength = F.col("count") / (F.col("companions") + CO_PURCHASE_PRIOR)
    ranked = with_row_number(pair_counts, -F.col("count"), "companion", ["product_id"])
    return lookup_join(ranked, totals, ["product_id"]).select(
        "product_id", "companion", strength.alias("strength"), "number"
    )


def _get_bundle_members(bundles: DataFrame, places: int) -> DataFrame:
    """Return the `members` of each multi-product bundle, keyed by its representative `companion`."""
    # A bundle's products tie and ties are broken by id, so only the first `places` can be recommended.
    top_members = top_per_group(bundles, ["bundle"], ["product_id"], places)
    members = (
        top_members.groupBy("bundle")
        .agg(F.collect_list("product_id"))
        .toDF("companion", "members")
    )
    return broadcast_if_small(checkpointed(members.filter(F.size("members") > 1)))


def _get_seed_purchases(
    purchases: DataFrame, customers: DataFrame, rules: DataFrame, opening: int
) -> DataFrame:
    """Return the purchases that have rules, with the customer's affinity (`taste`) and scan `depth`.

    `first_pull` and `later_pull` are the scores from the product's rules at ranks 1 and `opening`.
    """
    rule_stats = rules.groupBy("product_id").agg(
        F.count("*").alias("rules"),
        F.max("strength").alias("first"),
        F.max(F.when(F.col("number") == opening, F.col("strength"))).alias("later"),
    )
    affinity = F.col("count") / F.col("purchases")
    return lookup_join(
        lookup_join(purchases, customers, ["customer_id"]), rule_stats, ["product_id"]
    ).select(
        "customer_id",
        "product_id",
        affinity.alias("taste"),
        F.least("depth", "rules").alias("depth"),
        F.col("depth").alias("needed"),
        (affinity * F.col("first")).alias("first_pull"),
        (affinity * F.col("later")).alias("later_pull"),
    )


def _generate_initial_candidates(
    seeds: DataFrame, rules: DataFrame, members: DataFrame, opening: int
) -> DataFrame:
    """Generate about `needed` candidates from the top `opening` rules of each customer's best seeds."""
    sort_order = [F.desc("later_pull"), "product_id"]
    top_seeds = top_per_group(
        seeds.dropna(subset="later_pull"),
        ["customer_id"],
        sort_order,
        INITIAL_RULE_COUNT,
    )
    top_seeds = top_seeds.filter((F.col("place") - 1) * opening < F.col("needed"))
    matched_rules = lookup_join(
        top_seeds, rules.filter(F.col("number") <= opening), ["product_id"]
    )
    candidates = _expand_rules_to_candidates(
        matched_rules.filter("number <= depth"), members
    )
    return candidates.select("customer_id", "product_id", "score")


def _generate_higher_ranked_candidates(
    seeds: DataFrame,
    last: DataFrame,
    rules: DataFrame,
    members: DataFrame,
    opening: int,
) -> DataFrame:
    """Generate the candidates that outrank the `last` entry of each customer's initial top k.

    A customer with no such entry gets all candidates.
    """
    thresholds = last.toDF("customer_id", "last_id", "bar")
    seeds = lookup_join(seeds, thresholds, ["customer_id"], "left")
    threshold = F.zeroifnull("bar")
    # A product's n-th rule has a strength of at most 1/n, which bounds the scan depth.
    depth = F.least(
        "depth",
        F.ceil(F.try_divide("taste", threshold)),
        F.when(F.col("later_pull") < threshold, opening),
    )
    seeds = seeds.filter(F.col("first_pull") >= threshold).withColumn("depth", depth)
    matched_rules = _join_ranked_pages(seeds, rules, ["product_id"])
    candidates = _expand_rules_to_candidates(
        matched_rules.filter(F.col("taste") * F.col("strength") >= threshold), members
    )
    ranks_higher = (F.col("score") > threshold) | (
        F.col("product_id") < F.col("last_id")
    )
    return candidates.filter(ranks_higher).select("customer_id", "product_id", "score")


def _expand_rules_to_candidates(
    matched_rules: DataFrame, members: DataFrame
) -> DataFrame:
    """Explode each matched rule into one scored candidate per product in its companion's bundle."""
    return (
        lookup_join(matched_rules.drop("product_id"), members, ["companion"], "left")
        .withColumn(
            "product_id", F.explode(F.coalesce("members", F.array("companion")))
        )
        .withColumn("score", F.col("taste") * F.col("strength"))
    )


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Return each product's `score` and rank (`number`) by its share of customer-product pairs."""
    buyer_counts = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    score = POPULARITY_WEIGHT * F.try_divide("buyers", F.lit(purchases.count()))
    ranked = with_row_number(buyer_counts, -F.col("buyers"), "product_id")
    return checkpointed(ranked.select("product_id", score.alias("score"), "number"))


def _generate_popular_candidates(
    customers: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Generate enough popular candidates to fill each customer's top k after excluding purchases.

    Every customer needs the first page, so it is inlined as a literal to avoid a skewed join key.
    """
    first_page = popularity.filter(F.col("number") < PAGE_SIZE)
    (page_json,) = first_page.agg(F.to_json(F.collect_list(F.struct("*")))).first()
    page = F.from_json(F.lit(page_json), ArrayType(popularity.schema))
    first_page_candidates = customers.select("*", F.inline(page)).filter(
        "number <= depth"
    )
    later_page_candidates = _join_ranked_pages(customers, popularity, [], first_page=1)
    columns = "customer_id", "product_id", "score"
    return first_page_candidates.select(*columns).union(
        later_page_candidates.select(*columns)
    )


def _join_ranked_pages(
    df: DataFrame, rankings: DataFrame, keys: list[str], first_page: int = 0
) -> DataFrame:
    """Join each row of `df` to the matching `rankings` rows whose `number` is at most its `depth`."""
    pages = F.sequence(F.lit(first_page), F.floor(F.col("depth") / PAGE_SIZE))
    reaches_first_page = F.col("depth") >= first_page * PAGE_SIZE
    exploded = df.filter(reaches_first_page).withColumn("page", F.explode(pages))
    paged_rankings = rankings.withColumn("page", F.floor(F.col("number") / PAGE_SIZE))
    return lookup_join(exploded, paged_rankings, [*keys, "page"]).filter(
        "number <= depth"
    )
