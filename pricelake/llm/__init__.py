"""Operations on text and vector corpora: deduplication, classifiers, search, token files, packing."""
