-- Labelled and unlabelled applications stacked by name with an origin flag.
SELECT *, true AS is_train FROM application_train
UNION ALL BY NAME
SELECT *, false AS is_train FROM application_test
