"""The published column order of the three marts. Dashboards depend on it, so these lists are append-only."""

ORDER_SUMMARY_COLUMNS = """
    order_id customer_unique_id order_status
    order_purchase_timestamp order_approved_at order_delivered_carrier_date
    order_delivered_customer_date order_estimated_delivery_date
    actual_delivery_time_days delivery_delay_days is_delivered_on_time
    total_items unique_products unique_sellers total_order_value total_freight_value avg_item_price
    seller_ids_string product_categories
    payment_installments_count payment_types total_payment_amount
    credit_card_amount voucher_amount boleto_amount debit_card_amount
    total_reviews avg_review_score min_review_score max_review_score review_titles review_messages
    days_to_review customer_satisfaction_category
    customer_zip_code_prefix customer_city customer_state customer_seller_location_match
    is_repeat_order order_sequence_number is_repeat_seller_purchase order_value_vs_customer_avg
    state_order_value_percentile delivery_speed_vs_state_avg
    order_value_category gross_profit shopping_season_category
    etl_timestamp
""".split()

CUSTOMER_SUMMARY_COLUMNS = """
    customer_unique_id customer_zip_code_prefix customer_city customer_state
    total_orders first_order_date last_order_date customer_lifetime_days
    delivered_orders canceled_orders cancellation_rate avg_days_between_orders days_since_last_order
    total_spend avg_order_value total_freight_cost freight_to_price_ratio
    unique_products_purchased unique_categories_count top_categories
    payment_methods_count avg_installments
    total_reviews avg_review_score review_rate five_star_percent one_star_percent
    avg_days_to_review customer_sentiment
    avg_delivery_time avg_delivery_vs_estimated on_time_delivery_rate
    unique_sellers same_state_purchase_percent
    recency_days frequency monetary
    acquisition_year acquisition_quarter acquisition_month
    etl_timestamp
    primary_payment_method
    recency_score frequency_score monetary_score rfm_score customer_segment
""".split()

PRODUCT_SUMMARY_COLUMNS = """
    product_id product_category_name product_weight_g
    product_length_cm product_height_cm product_width_cm product_volume_cm3 product_photos_qty
    total_orders total_units_sold first_order_date last_order_date product_lifetime_days
    total_revenue avg_price total_freight_value sales_velocity daily_revenue days_since_last_order
    recent_vs_overall_price_trend
    best_selling_month worst_selling_month avg_monthly_units sales_volatility
    max_monthly_growth min_monthly_growth
    category_sales_rank category_revenue_rank category_sales_percentile category_revenue_percentile category_size
    unique_sellers_count seller_concentration_index top_seller_id top_seller_units top_seller_share
    unique_customers customer_states_count top_customer_state repeat_purchase_rate new_customer_percent
    total_reviews avg_review_score five_star_percent one_star_percent product_sentiment
    review_rate avg_days_to_review comment_rate
    min_price max_price price_per_kg relative_category_price
    avg_delivery_time avg_delivery_vs_estimated on_time_delivery_rate cancellation_rate
    etl_timestamp
""".split()
