"""Column expressions shared by the operators: trimming, number syntax,
line dialects, byte codecs and calendar checks."""
