"""Operations on text corpora for preparing language-model training data."""
