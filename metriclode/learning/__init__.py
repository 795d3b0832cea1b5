"""Lightweight models trained on earlier LLM labels and job costs to reduce further LLM calls.

Each module provides a function that prepares examples, a ``fit`` that trains a model and saves it
to a directory, and a ``predict`` that scores examples with a fitted or loaded model.
"""
