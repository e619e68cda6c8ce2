"""Study preset, analysis frames and the named jobs built from the operators."""
