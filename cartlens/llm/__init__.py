"""Operations for preparing language-model training data: deduplication, filtering, mixing, encoding, search."""
