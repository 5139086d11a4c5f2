"""Price history for product pages, with a validity period for each price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.functions.formulas import literal, cast_money, aliased_exprs
from feira.operators.latest import get_latest_per_key
from feira.plans.pages.storefront import (
    PRODUCT_SPEC,
    LAYOUT,
    StoreLayout,
    parse_fetches,
)
from feira.sources.scratch import materialize, resolve_output_folder, scratch_scope
from feira.sources.tables import Shop, Source
from feira.sources.versions import replace_table

# An amount in Brazilian reais, such as R$ 1.204,90, with up to 16 digits before the decimal comma.
_PRICE_PATTERN = r"\AR\$ ?(?:[0-9]{1,16}|[0-9]{1,3}(?:\.[0-9]{3}){1,4}|[0-9](?:\.[0-9]{3}){5}),[0-9]{2}\z"
_NORMALIZED_PRICE = "translate(price, ',.R$ ', '.')"
_AMOUNT = (
    f"IF(price RLIKE {literal(_PRICE_PATTERN)}, {cast_money(_NORMALIZED_PRICE)}, NULL)"
)


def catalog_price_history(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    layout: StoreLayout = LAYOUT,
) -> DataFrame:
    """Build the SCD Type 2 price history of each product URL from all its fetches, including superseded ones.

    Writes ``catalog_price_history`` under ``target``. A fetch without a parseable price does not close a period
    and is reported in ``unreadable_prices``. Fetches with the same timestamp are deduplicated to the last stored.
    """
    target = resolve_output_folder(spark, target)
    pages = Shop(spark, source).table("stored_pages").filter("page_kind = 'product'")
    with scratch_scope(spark):
        reason = f"coalesce(product_fault, IF({_AMOUNT} IS NULL, 'unreadable_price', NULL)) AS reason"
        fetches = parse_fetches(pages, layout, PRODUCT_SPEC)
        columns = (
            "url",
            "page_id",
            "fetched_at",
            "price AS price_text",
            f"{_AMOUNT} AS price",
            reason,
        )
        fetches = materialize(fetches.selectExpr(*columns))
        invalid_prices = fetches.filter("reason IS NOT NULL").select(
            "url", "page_id", "reason", "price_text"
        )
        failed = pages.filter("html IS NULL").selectExpr(
            "url", "page_id", "'fetch_failed' AS reason"
        )
        replace_table(
            invalid_prices.unionByName(failed, allowMissingColumns=True),
            f"{target}/unreadable_prices",
        )

        valid_prices = fetches.filter("reason IS NULL").drop("price_text", "reason")
        observations = get_latest_per_key(
            valid_prices, ["url", "fetched_at"], ["page_id"]
        ).selectExpr(
            "url",
            "to_date(fetched_at) AS day",
            "price",
            "1L AS fetches",
            "fetched_at AS valid_from",
        )
        # Build periods per day first to avoid skew: a frequently fetched page is then spread across many tasks.
        periods = _build_price_periods(
            _build_price_periods(observations, "url", "day").drop("period_number"),
            "url",
        )
        window = "OVER (PARTITION BY url ORDER BY period_number)"
        changes = aliased_exprs(
            valid_to=f"lead(valid_from) {window}",
            price_change=cast_money(f"price - lag(price) {window}"),
        )
        return replace_table(
            periods.select("*", *changes), f"{target}/catalog_price_history"
        )


def _build_price_periods(observations: DataFrame, *keys: str) -> DataFrame:
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY valid_from)"
    return (
        observations.select(
            "*", *aliased_exprs(changed=f"price IS DISTINCT FROM lag(price) {window}")
        )
        .select("*", *aliased_exprs(period_number=f"int(count_if(changed) {window})"))
        .groupBy(*keys, "period_number", "price")
        .agg(*aliased_exprs(fetches="sum(fetches)", valid_from="min(valid_from)"))
    )
