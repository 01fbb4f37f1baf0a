"""Preparing text, vectors and chats for training language models."""
