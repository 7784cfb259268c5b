"""Writers for micro-batch outputs: folders per batch id, versioned dimension state."""
