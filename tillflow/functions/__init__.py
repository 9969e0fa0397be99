"""Column expressions shared by the operators; all of them are built-in Spark
expressions except `nfc`, which runs only over distinct label values."""
