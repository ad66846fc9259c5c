SELECT *, row_number() OVER (ORDER BY name)::INT AS name_order
FROM (
    SELECT name, strategy, primary_value,
        if(shape = 'pair', fallback_value, NULL) AS fallback_value,
        released_at AS last_synced
    FROM selector_rules
    WHERE shape IN ('pair', 'single')
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY released_at DESC, rule_id DESC) = 1
)
