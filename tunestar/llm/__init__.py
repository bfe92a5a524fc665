"""Operations of a large-scale training-data pipeline over document tables."""
