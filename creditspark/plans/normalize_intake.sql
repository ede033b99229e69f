-- Intake forms in human units to model feature values.
SELECT form_id, ext_source_1 * 1e0 AS EXT_SOURCE_1, ext_source_2 * 1e0 AS EXT_SOURCE_2, ext_source_3 * 1e0 AS EXT_SOURCE_3,
       -365e0 * years_employed AS DAYS_EMPLOYED, amt_annuity * 1e0 AS AMT_ANNUITY, -365e0 * age_years AS DAYS_BIRTH,
       amt_credit * 1e0 AS AMT_CREDIT, amt_goods_price * 1e0 AS AMT_GOODS_PRICE,
       CASE gender WHEN 'Female' THEN 0e0 WHEN 'Male' THEN 1e0 WHEN 'Other' THEN 2e0 ELSE 1e0 END AS CODE_GENDER,
       CASE WHEN owns_car = 'Yes' THEN 1e0 ELSE 0e0 END AS FLAG_OWN_CAR,
       CASE WHEN owns_realty = 'Yes' THEN 1e0 ELSE 0e0 END AS FLAG_OWN_REALTY
FROM intake_forms
