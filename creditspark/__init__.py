"""creditspark: credit-risk analytics on Spark.

Builds applicant features from application and repayment-history tables,
measures and compares probability-of-default (PD) models, turns PD into
approve / review / decline policies through expected loss, monitors drift and
group fairness, and explains every decision with reason codes.

Every operator takes and returns DataFrames; only small fitted parameters
(medians, thresholds, model coefficients) ever reach the Spark driver.
"""

__version__ = "0.1.0"
