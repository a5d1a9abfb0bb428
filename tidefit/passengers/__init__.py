"""Passenger domain logic: table definitions, preprocessing and saved models."""
