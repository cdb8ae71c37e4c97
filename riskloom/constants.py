"""Fixed values of the credit-risk domain that results depend on."""

# Master-scale PD upper bounds of ratings 1..25.
RATING_BOUNDS = [
    0.00032, 0.00044, 0.0006, 0.00083, 0.00114, 0.00156, 0.00215, 0.00297, 0.00409,
    0.00563, 0.00775, 0.01067, 0.0147, 0.02024, 0.02788, 0.03839, 0.05287, 0.0728,
    0.10026, 0.13807, 0.19014, 0.26185, 0.36059, 0.49659, 1.0,
]

# Mid PD of ratings 1..25, used by the binomial backtest.
RATING_MID_PD = [
    0.0002, 0.00037, 0.00051, 0.0007, 0.00097, 0.00133, 0.00184, 0.00253, 0.00348,
    0.0048, 0.0066, 0.0091, 0.01253, 0.01725, 0.02375, 0.03271, 0.04505, 0.06204,
    0.08543, 0.11765, 0.16203, 0.22313, 0.30728, 0.42316, 0.58275,
]

N_RATINGS = 25

# Ten fixed PD segments 0.1 .. 1.0 of the model report.
TEN_SEGMENT_BOUNDS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]

# Codes that mean "not applicable / unknown" rather than an amount.
SPECIAL_CODES = [9999999999, 8888888888]
SPECIAL_SHARE = 0.02

# Information value strength labels: upper limits and names.
IV_STRENGTH = [(0.02, "very weak"), (0.1, "weak"), (0.3, "medium"), (0.5, "strong")]
IV_STRENGTH_ABOVE = "suspicious"

# Population stability labels (development report and monitoring wording).
PSI_REPORT = [(0.10, "stable"), (0.25, "slight shift")]
PSI_REPORT_ABOVE = "critical"
PSI_MONITOR = [(0.10, "low"), (0.25, "medium")]
PSI_MONITOR_ABOVE = "high"

# Concentration (HHI) labels.
HHI_LEVELS = [(0.06, "balanced"), (0.10, "medium")]
HHI_ABOVE = "concentrated"

# Variance inflation labels.
VIF_LEVELS = [(5.0, "normal"), (10.0, "medium")]
VIF_ABOVE = "high"

# Share floors that keep PSI logarithms finite.
PSI_FLOOR_REPORT = 1e-4
PSI_FLOOR_MONITOR = 1e-8
PSI_FLOOR_DATE_SPLIT = 1e-9
