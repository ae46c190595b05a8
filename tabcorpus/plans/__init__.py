"""End-to-end jobs composed from the operators, including their writes."""
