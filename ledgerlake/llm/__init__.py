"""Preparation of text corpora: filtering, de-duplication, mixing and layout of training documents."""
