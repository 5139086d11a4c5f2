"""Joined fact tables shared by several mart sections.

In the customer mart, a customer is keyed by person and address. The address is stored as a struct
because struct fields are compared null-safely in both grouping and joins.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions.formulas import money_sum, aliased_exprs
from feira.operators.joins import join_summary
from feira.operators.parallelism import run_concurrently, get_partition_count
from feira.plans.marts.review_totals import ReviewTotals
from feira.plans.relations import (
    ORDER_PROGRESS_COLUMNS,
    PERSON_KEY,
    enrich_items,
    placed_orders,
    product_categories,
)
from feira.sources.scratch import materialize, materialize_bucketed
from feira.sources.tables import Shop

ADDRESS = "struct(customer_zip_code_prefix, customer_city, customer_state) AS address"
CUSTOMER_KEY = [PERSON_KEY, "address"]
CUSTOMER_COLUMNS = (PERSON_KEY, "address.*")

# Additive payment aggregates that can be rolled up to a coarser grain.
PAYMENT_AGGREGATES = {
    "payment_rows": "count(*)",
    "paid": money_sum("payment_value"),
    "installments": "sum(payment_installments)",
    "installment_rows": "count(payment_installments)",
}

# Sized so that one task can join and aggregate a bucket's orders and items in memory.
_ORDERS_PER_BUCKET = 80_000

# A person with more orders than this is treated as a skewed key and distributed across buckets.
BUSY_ORDERS = 1_000


class MartFacts:
    """Lazily built mart inputs. Orders, payments and items include the customer key.

    The facts named in ``shared`` are read several times, so they are materialized to avoid recomputation.
    """

    gathered = False

    def __init__(self, shop: Shop, shared: Collection[str] = ()):
        self.shop = shop
        self._shared = shared

    @classmethod
    def stored(cls, shop: Shop, *shared: str) -> MartFacts:
        """Create facts for full mart builds, precomputing placed orders, reviews and the facts in ``shared``."""
        facts = cls(shop, shared=("placed_orders", *shared))
        run_concurrently(
            shop.spark,
            *(
                partial(getattr, facts, name)
                for name in ("placed_orders", "reviews", *shared)
            ),
        )
        return facts

    @cached_property
    def buckets(self) -> int:
        """The bucket count used by all facts, so they are co-partitioned and join without another shuffle."""
        return max(
            get_partition_count(self.shop.spark),
            self.shop.orders.count() // _ORDERS_PER_BUCKET,
        )

    def by_order(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by ``order_id``."""
        return df.repartition(self.buckets, "order_id")

    def stored_by_order(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` bucketed by ``order_id``."""
        return materialize_bucketed(df, "order_id", self.buckets)

    @cached_property
    def placed_orders(self) -> DataFrame:
        """Orders with a matching customer account, including all columns from both tables."""
        orders = placed_orders(self.shop)
        return (
            self.stored_by_order(orders) if "placed_orders" in self._shared else orders
        )

    @cached_property
    def units(self) -> DataFrame:
        """All items partitioned by order, with product category and seller state but no customer key."""
        sellers = self.shop.sellers.selectExpr(
            "seller_id", "seller_state", "true AS known_seller"
        )
        items = enrich_items(
            self.shop, self.shop.items, product_categories(self.shop), "product_id"
        )
        items = enrich_items(self.shop, items, sellers, "seller_id").drop(
            "order_item_id"
        )
        return (
            self.stored_by_order(items)
            if "units" in self._shared
            else self.by_order(items)
        )

    @cached_property
    def reviews(self) -> ReviewTotals:
        """Reviews aggregated per order."""
        return ReviewTotals.of(self.shop.reviews)

    @cached_property
    def orders(self) -> DataFrame:
        """Orders with a matching customer account, including the customer key and order progress columns."""
        return self._keep(
            "orders",
            self.placed_orders.selectExpr(
                "order_id", PERSON_KEY, ADDRESS, *ORDER_PROGRESS_COLUMNS
            ),
        )

    @cached_property
    def payments(self) -> DataFrame:
        """Payments for ``orders``, aggregated by order and payment method before the join."""
        return self._keep(
            "payments",
            self._labelled(_aggregate_payments_by_method(self.shop.payments)).drop(
                "order_id"
            ),
        )

    @cached_property
    def items(self) -> DataFrame:
        """Line items for ``orders``."""
        return self._labelled(self.shop.items).drop("order_id")

    @cached_property
    def described_items(self) -> DataFrame:
        """Line items enriched with product category and seller state."""
        return self._keep(
            "described_items", self._labelled(self.units).drop("order_id")
        )

    def by_person(self, orders: DataFrame) -> list[PersonFacts]:
        """Bucket ``orders`` (``self.orders``, optionally with extra columns) and their payments and items by person.

        The first subset co-locates each person's rows in one bucket. Rows with skewed or null person keys, if any,
        are distributed across buckets by ``order_id`` and returned as a second subset.
        """
        skewed_counts = (
            self.orders.groupBy(PERSON_KEY)
            .count()
            .filter(f"count > {BUSY_ORDERS:d} OR {PERSON_KEY} IS NULL")
        )
        skewed_keys = materialize(skewed_counts.selectExpr(PERSON_KEY, "true AS busy"))
        bucketing_columns = aliased_exprs(
            lane=f"IF(busy, order_id, {PERSON_KEY})",
            busy_person=f"IF(busy, {PERSON_KEY}, NULL)",
        )

        def materialize_fact(df: DataFrame, *drop_columns: str) -> DataFrame:
            keyed_df = join_summary(df, F.broadcast(skewed_keys), [PERSON_KEY]).select(
                "*", *bucketing_columns
            )
            return materialize_bucketed(
                keyed_df.drop(PERSON_KEY, *drop_columns), "lane", self.buckets
            )

        def select_subset(
            condition: str, person_column: str, colocated: bool
        ) -> PersonFacts:
            filtered_tables = (
                table.filter(condition).withColumnRenamed(person_column, PERSON_KEY)
                for table in tables
            )
            return PersonFacts(*filtered_tables, self.reviews, colocated)

        tables = run_concurrently(
            self.shop.spark,
            lambda: materialize_fact(orders),
            lambda: materialize_fact(
                self._labelled(
                    _aggregate_payments_by_method(self.by_order(self.shop.payments))
                ),
                "order_id",
            ),
            lambda: materialize_fact(
                self._labelled(self.units), "order_id", "known_seller"
            ),
        )
        return [
            select_subset("busy IS NULL", "lane", True),
            *(
                []
                if skewed_keys.isEmpty()
                else [select_subset("busy", "busy_person", False)]
            ),
        ]

    def _labelled(self, df: DataFrame) -> DataFrame:
        return df.join(self.orders.select("order_id", *CUSTOMER_KEY), "order_id")

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        return materialize(df) if name in self._shared else df


@dataclass(frozen=True)
class PersonFacts:
    """All facts for a subset of people. If co-located (``gathered``), grouping by person needs no shuffle."""

    orders: DataFrame
    payments: DataFrame
    described_items: DataFrame
    reviews: ReviewTotals
    gathered: bool

    @property
    def items(self) -> DataFrame:
        """Line items for ``orders``."""
        return self.described_items


CustomerFacts = MartFacts | PersonFacts


def join_on_customer(
    facts: CustomerFacts, df: DataFrame, totals: DataFrame, how: str = "left"
) -> DataFrame:
    """Join two DataFrames derived from ``facts``, each with one row per customer."""
    if not facts.gathered:
        return df.join(totals, CUSTOMER_KEY, how)
    # An equality predicate would make the address a join key, forcing a shuffle of both bucketed inputs.
    join_condition = F.expr(
        f"{PERSON_KEY} = own_person AND array_contains(array(address), own_address)"
    )
    aliases = {PERSON_KEY: "own_person", "address": "own_address"}
    return df.join(totals.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def join_on_person(facts: CustomerFacts, df: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join ``df`` to ``totals``, which has one row per person. Both must be derived from ``facts``."""
    return (
        df.join(totals, PERSON_KEY, "left")
        if facts.gathered
        else join_summary(df, totals, [PERSON_KEY])
    )


def _aggregate_payments_by_method(payments: DataFrame) -> DataFrame:
    return payments.groupBy("order_id", "payment_type").agg(
        *aliased_exprs(**PAYMENT_AGGREGATES)
    )
