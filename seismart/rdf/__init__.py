"""Convert tables and the warehouse to RDF, and process graphs as DataFrames."""
