"""A Spark warehouse for hospital discharge records: loading, modelling, auditing and analysis."""
