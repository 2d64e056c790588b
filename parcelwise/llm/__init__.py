"""Operations for preparing language-model training data: deduplication, filtering, counting, packing."""
