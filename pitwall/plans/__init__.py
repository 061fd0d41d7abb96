"""Models and analyses composed from the operators: staging, marts, lap analysis,
data quality and ingestion."""
