"""Readers for the warehouse tables, landed request sheets and landed recommender replies."""
