"""Reports and analyses over the models, implemented as DataFrame transformations."""
