"""The jobs: cleaning, the star schema, loading, reports and analyses."""
