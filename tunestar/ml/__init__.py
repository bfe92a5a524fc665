"""Models over listening behaviour, trained with Spark ML."""
