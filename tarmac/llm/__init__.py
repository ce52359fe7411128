"""Operators that prepare text, chat, web and embedding data for model training."""
