-- uses: validated_samples
SELECT * FROM validated_samples
