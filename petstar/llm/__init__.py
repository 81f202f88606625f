"""Operations for preparing language-model training data at scale: search and
near-duplicate detection, tokenisation, archives, mixing, language ID, sharding."""
