"""Classification and regression metrics over scored DataFrames."""
