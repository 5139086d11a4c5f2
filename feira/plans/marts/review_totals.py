"""Review metrics shared by the customer and product marts, counting each review once.

Reviews are pre-aggregated per order before joining to customers or products, which avoids fan-out between
a large order's products and its reviews. A review shared by several orders is attributed to one canonical
order (``anchor``). Its duplicates on other orders (``echoes``) count only for groups that do not contain
the canonical order. Duplicates are also pre-aggregated, by a hash of the set of orders that share the
review (``bundle``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feira.functions.formulas import aliased_exprs, safe_divide
from feira.operators.joins import join_summary
from feira.sources.scratch import materialize

# Unpivot a review into up to three separately counted facts: its existence, its score and the presence of a comment.
_UNPIVOT_FACTS = """stack(3, 'review', NULL, true, 'score', review_score, review_score IS NOT NULL, 'comment', NULL, commented)
            AS (kind, score, holds)"""
_FACT_KEY = ["review_id", "kind", "score"]

# The contribution of one fact row to each counter.
_COUNTER_EXPRS = {
    "reviews": "int(kind = 'review')",
    "scores": "int(kind = 'score')",
    "points": "score",
    "fives": "int(score <=> 5)",
    "ones": "int(score <=> 1)",
    "comments": "int(kind = 'comment')",
}


@dataclass(frozen=True)
class ReviewTotals:
    """Pre-aggregated review counters.

    ``per_order`` holds each order's counters and first review date. ``echoes`` holds the counters for the
    cross-order duplicates excluded from ``per_order``.
    """

    per_order: DataFrame
    echoes: DataFrame

    @classmethod
    def of(cls, reviews: DataFrame) -> ReviewTotals:
        """Compute the totals from a review table, which may contain duplicate rows."""
        has_comment_expr = "review_comment_message IS NOT NULL AS commented"
        reviews = reviews.selectExpr(
            "review_id",
            "order_id",
            "review_score",
            "review_creation_date",
            has_comment_expr,
        )
        duplicate_counts = materialize(_count_duplicate_facts(reviews))
        increments = _unpivot_review_facts(reviews.distinct()).select(
            "order_id",
            "review_creation_date",
            *aliased_exprs(**_COUNTER_EXPRS, sign="1"),
        )
        decrements = duplicate_counts.selectExpr(
            "order_id", *_COUNTER_EXPRS, "-1 AS sign"
        )
        signed_sums = {name: f"sum(sign * {name})" for name in _COUNTER_EXPRS}
        per_order = (
            increments.unionByName(decrements, allowMissingColumns=True)
            .groupBy("order_id")
            .agg(
                *aliased_exprs(
                    **signed_sums, first_review_date="min(review_creation_date)"
                )
            )
        )
        return cls(per_order, duplicate_counts)

    def measures(self, orders: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute review counts, scores and days to review by ``keys``, omitting groups without reviews.

        ``orders`` must contain each order once per key.
        """
        canonical_counts = join_summary(
            orders, self.per_order, ["order_id"], "inner"
        ).selectExpr(
            *keys,
            *_COUNTER_EXPRS,
            "datediff(first_review_date, order_purchase_timestamp) AS days_to_review",
        )
        canonical_orders = self.echoes.select("anchor").distinct()
        canonical_keys = orders.selectExpr(*keys, "order_id AS anchor").join(
            canonical_orders, "anchor", "left_semi"
        )
        noncanonical_counts = (
            orders.join(self.echoes, "order_id")
            .join(canonical_keys, [*keys, "anchor"], "left_anti")
            .select(*keys, "bundle", *_COUNTER_EXPRS)
            .distinct()
            .drop("bundle")
        )
        agg_exprs = aliased_exprs(
            total_reviews="sum(reviews)",
            avg_review_score=safe_divide("sum(points)", "sum(scores)"),
            five_star_percent="sum(fives) / sum(reviews)",
            one_star_percent="sum(ones) / sum(reviews)",
            comment_rate="sum(comments) / sum(reviews)",
            avg_days_to_review="avg(days_to_review)",
        )
        return (
            canonical_counts.unionByName(noncanonical_counts, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(*agg_exprs)
        )


def _unpivot_review_facts(reviews: DataFrame) -> DataFrame:
    return reviews.selectExpr("*", _UNPIVOT_FACTS).filter("holds")


def _count_duplicate_facts(reviews: DataFrame) -> DataFrame:
    """Aggregate counters for the review facts that each order duplicates from a canonical order.

    Among the orders sharing a fact, the canonical order (``anchor``) is the one with the most shared reviews.
    """
    duplicate_ids = reviews.groupBy("review_id").count().filter("count > 1")
    shared_reviews = materialize(
        join_summary(reviews, duplicate_ids, ["review_id"], "left_semi").distinct()
    )
    shared_review_counts = shared_reviews.groupBy("order_id").agg(
        *aliased_exprs(load="count(*)")
    )
    facts = _unpivot_review_facts(
        join_summary(shared_reviews, shared_review_counts, ["order_id"])
    )
    order_set_hash = (
        "struct(bit_xor(xxhash64(1, order_id)), bit_xor(xxhash64(2, order_id)))"
    )
    canonical_orders = facts.groupBy(*_FACT_KEY).agg(
        *aliased_exprs(
            anchor="max_by(order_id, struct(load, order_id))", bundle=order_set_hash
        )
    )
    grouped_duplicates = (
        join_summary(_unpivot_review_facts(shared_reviews), canonical_orders, _FACT_KEY)
        .filter("order_id != anchor")
        .groupBy("order_id", "anchor", "bundle")
    )
    return grouped_duplicates.agg(
        *aliased_exprs(
            **{name: f"sum({expr})" for name, expr in _COUNTER_EXPRS.items()}
        )
    )
