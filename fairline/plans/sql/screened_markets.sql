-- Every bronze market with its prices, and the reason why silver drops it, if it does.
SELECT * EXCLUDE (prices), prices[1] AS yes_price, prices[2] AS no_price,
    CASE
        WHEN active IS NOT TRUE OR closed IS NOT FALSE THEN 'not_open'
        WHEN outcomes IS DISTINCT FROM '["Yes", "No"]' THEN 'not_binary'
        WHEN prices[1] IS NULL THEN 'no_yes_price'
    END AS reason
FROM (
    SELECT *, list_transform(
        json_extract_string(if(json_valid(outcome_prices), outcome_prices, '[]'), '$[*]'),
        lambda text: CASE
            WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE)
        END
    ) AS prices
    FROM prediction_markets
)
