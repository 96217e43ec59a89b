"""Domain jobs built from the operators: preparation, audits, modelling,
reports and the end-to-end jobs."""
