"""Operators that turn raw crawled text into a training corpus."""
