"""Market baskets: products bought in the same orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.plans.star import GOLD_CTES
from salesmart.sources.storage import materialize

#: Products of an order whose pairs one task lists, at most; the products of larger orders are cut into blocks.
BLOCK_PRODUCTS = 200


def order_products(lines: DataFrame) -> DataFrame:
    """The distinct products of every order in ascending order: order_number, products."""
    return lines.groupBy("order_number").agg(F.array_sort(F.collect_set("product_key")).alias("products"))


def shared_orders(baskets: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """How many orders two products share: a, b (a < b), orders_together.

    ``baskets`` has rows of order_number and product_key.
    """
    return count_pairs(order_products(baskets), block_products)


def count_pairs(orders: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """How many of the orders (see :func:`order_products`) hold both of two products: a, b (a < b), orders_together.

    An order lists its own pairs, without a join. The products of a large order
    are dealt to blocks, and each pair of blocks is joined for itself, so the
    pairs of one order are spread over many tasks.
    """
    size = F.size("products")
    later = F.slice("products", F.col("place") + 2, size)
    listed = (orders.where(size.between(2, block_products)).select("products", F.posexplode("products").alias("place", "a"))
              .select("a", F.explode(later).alias("b")))
    blocks = F.ceil(size / block_products).cast("int")
    large = orders.where(size > block_products).select("order_number", blocks.alias("blocks"), F.explode("products").alias("product_key"))
    own = F.pmod(F.xxhash64("product_key"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = large.select("order_number", F.col("product_key").alias("a"), own.alias("block_a"), every.alias("block_b"))
    right = large.select("order_number", F.col("product_key").alias("b"), own.alias("block_b"), every.alias("block_a"))
    joined = left.join(right, ["order_number", "block_a", "block_b"]).where("a < b").select("a", "b")
    return listed.unionByName(joined).groupBy("a", "b").agg(F.count("*").alias("orders_together"))


def products_bought_together(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """For every product, the ``n`` others that share the most orders with it (ties: smaller key first).

    confidence is the share of the product's orders that hold the other one
    too; lift compares it with the other's share of all orders.
    """
    baskets = materialize(order_products(
        fact.where(F.col("product_key").isNotNull() & F.col("order_number").isNotNull())), "baskets")
    pairs = materialize(count_pairs(baskets), "product-pairs")
    both = pairs.select(F.col("a").alias("product_key"), F.col("b").alias("other_product_key"), "orders_together").unionByName(
        pairs.select(F.col("b").alias("product_key"), F.col("a").alias("other_product_key"), "orders_together"))
    best = Window.partitionBy("product_key").orderBy(F.desc("orders_together"), "other_product_key")
    top = both.withColumn("pair_rank", F.row_number().over(best)).where(F.col("pair_rank") <= n)
    orders = baskets.count()
    sold = baskets.select(F.explode("products").alias("product_key")).groupBy("product_key").agg(F.count("*").alias("orders")).join(
        products.select("product_key", "product_name"), "product_key", "left")
    others = sold.select(F.col("product_key").alias("other_product_key"), F.col("product_name").alias("other_product_name"),
                         F.col("orders").alias("other_orders"))
    confidence = F.col("orders_together") / F.col("orders")
    return top.join(sold, "product_key").join(others, "other_product_key").select(
        "product_key", "pair_rank", "product_name", "other_product_key", "other_product_name", "orders_together",
        confidence.alias("confidence"), (confidence / (F.col("other_orders") / F.lit(orders))).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {GOLD_CTES},
baskets AS (SELECT DISTINCT order_number, product_key FROM fact_sales WHERE product_key IS NOT NULL AND order_number IS NOT NULL),
sold AS (SELECT product_key, count(*) AS orders FROM baskets GROUP BY 1),
pairs AS (SELECT a.product_key, b.product_key AS other, count(*) AS orders_together
          FROM baskets a JOIN baskets b ON a.order_number = b.order_number AND a.product_key <> b.product_key GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_key ORDER BY orders_together DESC, other)::INTEGER AS pair_rank FROM pairs)
SELECT r.product_key, pair_rank, p.product_name, other AS other_product_key, q.product_name AS other_product_name,
       orders_together, orders_together / s.orders AS confidence,
       orders_together / s.orders / (t.orders / (SELECT count(DISTINCT order_number) FROM baskets)) AS lift
FROM ranked r JOIN sold s USING (product_key) JOIN sold t ON t.product_key = other
JOIN dim_products p ON p.product_key = r.product_key JOIN dim_products q ON q.product_key = other
WHERE pair_rank <= 5
"""
