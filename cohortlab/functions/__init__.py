"""Column expressions shared by the operators; all run inside the JVM."""

from cohortlab.functions.scalar import (
    argmax, clean_name, days_before, icd9_category, keyed_draw, parse_date, parse_iso_timestamp,
    parse_number, set_jaccard, sigmoid, softmax, svmlight_line,
)
