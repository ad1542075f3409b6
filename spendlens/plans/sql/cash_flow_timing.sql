SELECT campaign_id, platform, report_date,
    floor(payment_terms_days)::BIGINT AS days_to_payment,
    report_date + days_to_payment::INT AS cash_inflow_date,
    1 / (1 + 0.12 / 365) ** days_to_payment AS discount_factor,
    sales * discount_factor AS npv_sales,
    npv_sales / if(spend = 0, 1, spend) AS npv_roas,
    sales - npv_sales AS cash_flow_impact
FROM costed_days
