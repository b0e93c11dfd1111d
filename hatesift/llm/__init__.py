"""Operators that clean, filter and pack a text corpus for language-model training.

Each module holds one operator as DataFrame-to-DataFrame functions; ``queries``
applies them to the tables of a data folder with production settings.
"""
