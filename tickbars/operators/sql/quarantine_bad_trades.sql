-- Trade rows breaking a format rule, with the rules they break.
SELECT * FROM (SELECT *, list_filter([
        CASE WHEN tape IS NULL OR tape NOT BETWEEN 1 AND 3 THEN 'tape' END,
        CASE WHEN exchange IS NULL OR NOT (exchange BETWEEN 1 AND 21 OR exchange = 62) THEN 'exchange' END,
        CASE WHEN trf IS NOT NULL AND NOT (trf BETWEEN 1 AND 21 OR trf = 62) THEN 'trf' END,
        CASE WHEN size IS NULL OR size NOT BETWEEN 0 AND 4294967295 THEN 'size' END,
        CASE WHEN conditions IS NULL OR len(list_filter(conditions, lambda c: c IS NULL OR c < 0 OR c > 255)) > 0 THEN 'conditions' END,
        CASE WHEN correction IS NULL OR correction NOT BETWEEN 0 AND 255 THEN 'correction' END,
        CASE WHEN price IS NULL OR NOT isfinite(price) THEN 'price' END
    ], lambda r: r IS NOT NULL) AS reasons FROM trades) WHERE len(reasons) > 0
