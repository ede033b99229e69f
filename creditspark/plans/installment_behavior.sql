-- Per-payment days late / early (at least 0), payment gap and ratio.
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER,
       CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT < 0 THEN 0e0 ELSE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT END AS INST_DAYS_PAST_DUE,
       CASE WHEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT < 0 THEN 0e0 ELSE DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT END AS INST_DAYS_EARLY,
       AMT_PAYMENT - AMT_INSTALMENT AS INST_PAYMENT_GAP,
       CASE WHEN AMT_INSTALMENT <> 0 THEN AMT_PAYMENT / AMT_INSTALMENT END AS INST_PAYMENT_RATIO
FROM installments_payments
