"""Preparation of language-model training data: web archives, personal data,
near-duplicates, benchmark leaks, secrets, language, toxicity, quality, chat
formatting and sequence packing, each as a Spark operator."""
