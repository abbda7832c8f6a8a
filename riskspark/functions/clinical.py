"""Clinical presets: column roles, plausible ranges, request rules and the
category vocabularies of the encounter (cohort) table.

The scorecard coefficients used elsewhere are demonstrations, not validated
medical models.
"""

from __future__ import annotations

TARGET = "poor_outcome"
ID_COLUMNS = ("encounter_id", "study_patient_code", "encounter_code")
LEAKAGE_COLUMNS = ("poor_outcome_probability_demo",)
TREATMENT_COLUMNS = ("vasopressor_used", "mechanical_ventilation")
TIMESTAMP_COLUMNS = ("admission_time", "recorded_at")

FLAGS = ("hypertension", "diabetes", "coronary_disease", "chronic_kidney_disease",
         "infection_suspected", "trauma_suspected")
MEASUREMENTS = ("heart_rate", "systolic_bp", "diastolic_bp", "respiratory_rate",
                "oxygen_saturation", "temperature_c", "hemoglobin", "white_blood_cell",
                "platelet", "creatinine", "lactate", "c_reactive_protein")
# Numeric model inputs in model order: age, bmi, the flags, the measurements, shock index.
NUMERIC_FEATURES = ("age", "bmi", *FLAGS, *MEASUREMENTS, "shock_index")
CATEGORICAL_FEATURES = ("sex", "admission_type")

# Plausible value ranges (inclusive) for data-quality alerts.
PLAUSIBLE_RANGES = {
    "age": (0, 120), "bmi": (10, 80), "heart_rate": (20, 250), "systolic_bp": (40, 260),
    "diastolic_bp": (20, 180), "respiratory_rate": (4, 80), "oxygen_saturation": (30, 100),
    "temperature_c": (25, 45), "hemoglobin": (20, 250), "white_blood_cell": (0.1, 100),
    "platelet": (1, 1000), "creatinine": (5, 1500), "lactate": (0, 30),
    "c_reactive_protein": (0, 500), "shock_index": (0, 5),
}

# Substrings of lower-cased column names that mark a leakage column.
LEAKAGE_NAME_PATTERNS = ("probability_demo", "prediction", "predicted", "outcome_probability")

HIGH_MISSING_RATE = 0.15
RARE_CLASS_SHARE = 0.05

# Canonical categories and the spellings mapped onto them (after trimming and
# lower-casing).  Values outside these lists are treated as missing.
SEX_VOCABULARY = {
    "male": ("male", "男", "男性", "m"),
    "female": ("female", "女", "女性", "f"),
}
ADMISSION_VOCABULARY = {
    "emergency": ("emergency", "急诊", "急诊入院"),
    "elective": ("elective", "择期", "择期入院"),
    "transfer": ("transfer", "icu_transfer", "icu转入", "icu 转入"),
}
CATEGORY_VOCABULARIES = {"sex": SEX_VOCABULARY, "admission_type": ADMISSION_VOCABULARY}

# Scoring-request rules: inclusive bounds of the 22 required fields (hemoglobin
# in g/dL) and the exact spellings a request must use.
REQUEST_BOUNDS = {
    "age": (18, 100), "bmi": (10, 60), "heart_rate": (30, 220), "systolic_bp": (50, 250),
    "diastolic_bp": (20, 150), "respiratory_rate": (6, 60), "oxygen_saturation": (50, 100),
    "temperature_c": (30, 43), "hemoglobin": (3, 25), "white_blood_cell": (0.1, 80),
    "platelet": (5, 1000), "creatinine": (10, 1200), "lactate": (0.1, 30),
    "c_reactive_protein": (0, 500),
}
REQUEST_FLAGS = FLAGS
REQUEST_SEX = ("Male", "Female")
REQUEST_ADMISSION = ("Emergency", "Elective", "ICU_transfer")
REQUEST_FIELDS = ("age", "sex", "bmi", "admission_type", *FLAGS, *MEASUREMENTS)

# Risk bands: (low cut, high cut).  Serving uses 0.20/0.50; the prediction log
# and the bedside engine use 0.30/0.70.
SERVING_BANDS = (0.2, 0.5)
LOG_BANDS = (0.3, 0.7)
