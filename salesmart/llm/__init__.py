"""Preparation of language-model training text: quality rules, URL filters,
personal data, secrets, duplicates at every grain, benchmark leaks, licences
and sequence packing, each as a Spark job over a table of documents."""
