"""DuckDB SQL for the delivery training set."""

from feira.plans.delivery.features_sql import DELIVERY_FEATURES_SQL
from feira.plans.delivery.training import CATEGORIES, NUMBERS
from feira.plans.relations_sql import build_split_sql

_IMPUTED_COLUMNS_SQL = ", ".join(
    [
        f"coalesce({n}::DOUBLE, (SELECT median({n}::DOUBLE) FROM units WHERE split = 'train'), 0) AS {n}"
        for n in NUMBERS
    ]
    + [f"coalesce({name}, 'missing') AS {name}" for name in CATEGORIES]
)
_Z_SCORES_SQL = ", ".join(
    f"""({name} - (SELECT coalesce(avg({name}), 0) FROM training))
        / (SELECT if(count(DISTINCT {name}) > 1, stddev_pop({name}), 1) FROM training) AS z_{name}"""
    for name in NUMBERS
)
_CATEGORY_INDEXES_SQL = ", ".join(
    f"list_position((SELECT list_sort(list(DISTINCT {name})) FROM training), {name}) - 1 AS {index_column}"
    for name, index_column in CATEGORIES.items()
)

DELIVERY_TRAINING_SET_SQL = f"""
WITH units AS MATERIALIZED (
    SELECT *, {build_split_sql("order_id || ':' || order_item_id")} AS split FROM ({DELIVERY_FEATURES_SQL})
), filled AS MATERIALIZED (
    SELECT * REPLACE ({_IMPUTED_COLUMNS_SQL}) FROM units
), training AS (
    SELECT * FROM filled WHERE split = 'train'
)
SELECT order_id, order_item_id, split, actual_delivery_time, {_Z_SCORES_SQL}, {_CATEGORY_INDEXES_SQL} FROM filled
"""
