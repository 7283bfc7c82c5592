"""Operations on text corpora for training data: sharding, quality, duplicates, privacy, packing."""
