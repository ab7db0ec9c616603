"""Operators that turn raw text, pages, vectors and chats into training data."""
